"""Reports implemented as DataFrame transformations.

By default, reports aggregate across all accounts. Where a function takes `per`, all its inputs are
grouped by those columns, such as `account_id`, and each business is reported independently.
"""
