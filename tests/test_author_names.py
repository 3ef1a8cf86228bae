import pytest
from pyspark.sql import functions as F

from presstally.plans import author_names
from presstally.queries import catalog
from presstally.queries.inputs import Inputs
from presstally.storage import materialize
from tests.helpers import collect_tuples, write_tables


@pytest.fixture(scope="module")
def names(spark, tmp_path_factory) -> str:
    """Write tables of fictional authors. ISBN n has author n; ISBN 99 and ASIN B9 have none."""
    roster = [
        "Zoë O'Hara",
        "Sam Smith",
        "Sam Smith",
        "Katharine Long",
        "Maria Olsen",
        "Maria Olson",
    ]
    sales = [
        ("O'Hara, Zoe", 99),
        ("Zoë O'Hara", 4),
        *[("Night Owl", 1)] * 3,
        ("Owl, Night", 4),
        ("Sam Smith", 3),
        ("Katherine Long", 99),
        ("Maria Olsan", 99),
        ("House Name", 1),
        ("House Name", 2),
        ("Not Rostered", 7),
        ("?", 99),
        (None, 99),
    ]
    return write_tables(
        tmp_path_factory.mktemp("names"),
        authors=[dict(author_id=n, full_name=name) for n, name in enumerate(roster, 1)],
        title_catalog=[dict(isbn_13=n, author_id=n) for n in range(1, 8)]
        + [dict(asin="B9", author_id=None)],
        print_sales=[dict(author=name, isbn_13=isbn) for name, isbn in sales],
        digital_sales=[dict(author="Night Owl", asin="B9", amount=5)],
    )


def test_names_resolve_by_first_method_with_unambiguous_match(spark, names):
    resolved_df = catalog.resolve_author_names(spark, names).drop("full_name")
    assert {name: tuple(rest) for name, *rest in collect_tuples(resolved_df)} == {
        "O'Hara, Zoe": (1, "roster_name", 1, 1, 1),
        "Zoë O'Hara": (1, "roster_name", 1, 1, 0),
        "Night Owl": (1, "catalog_evidence", 0.75, 4, 1),
        "Owl, Night": (1, "catalog_evidence", 0.75, 1, 0),
        "Sam Smith": (3, "catalog_evidence", 1, 1, 0),
        "Katherine Long": (4, "near_spelling", 0.6, 1, 1),
        "Maria Olsan": (None, "unresolved", None, 1, 1),
        "House Name": (None, "unresolved", None, 2, 0),
        "Not Rostered": (None, "unresolved", None, 1, 0),
        "?": (None, "unresolved", None, 1, 1),
    }


def test_only_unattributed_revenue_is_recoverable(spark, names):
    assert sorted(collect_tuples(catalog.recoverable_royalties(spark, names))) == [
        (1, "Zoë O'Hara", 2, 15, 0.75, 4.5),
        (4, "Katharine Long", 1, 10, 0.6, 3),
    ]


def test_resolves_authors_of_held_out_catalog_entries(spark, sample):
    inputs = Inputs(spark, sample)
    catalog_df = inputs["title_catalog"]
    authors_df = inputs["authors"]
    is_held_out = F.pmod(F.xxhash64("isbn_13"), F.lit(5)) == 0
    credits_df = author_names.aggregate_author_credits(
        inputs.sales, inputs.converted, catalog_df.filter(~is_held_out)
    )
    resolved_df = author_names.resolve_author_names(materialize(credits_df), authors_df)
    resolved_ids = dict(collect_tuples(resolved_df, "author_name", "author_id"))
    held_out_df = inputs.sales.join(catalog_df.filter(is_held_out), "isbn_13").join(
        authors_df, "author_id", "semi"
    )
    expected = set(
        collect_tuples(held_out_df.filter("author IS NOT NULL"), "author", "author_id")
    )
    is_correct = [
        resolved_ids[name] == author_id
        for name, author_id in expected
        if resolved_ids[name] is not None
    ]
    assert len(expected) > 100 and len(is_correct) >= 0.9 * len(expected)
    assert sum(is_correct) >= 0.9 * len(is_correct)
