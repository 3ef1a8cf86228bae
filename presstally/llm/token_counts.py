"""Token counting with vectorized BPE merges.

The distinct pre-tokens in a batch of texts are stored in one ragged array. In each round, all of
them merge their lowest-ranked pair at once. The symbols remaining at the end are counted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presstally.llm.array_tokenizer import ArrayTokenizer
from presstally.llm.pretokens import TOKENIZER_BATCH_BYTES
from presstally.llm.texts import apply_text_udf, sanitize_text


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `n_bytes` and `n_tokens` for each row's full `text`, without a shuffle.

    `tokenizer_path` is a byte-level BPE file from the `tokenizers` library. Counts match the
    library's output without BOS and EOS tokens. A special token's string within a text counts as
    one token. Both counts are 0 for null or empty text. Duplicate rows are each counted
    separately.
    """
    tokenizer = ArrayTokenizer.from_file(tokenizer_path)
    counts = apply_text_udf(
        lambda texts: {"n_tokens": tokenizer.count(texts)},
        "n_tokens bigint",
        TOKENIZER_BATCH_BYTES,
    )
    return docs.withColumns(
        {
            "n_bytes": F.octet_length(sanitize_text()).cast("bigint"),
            "n_tokens": counts["n_tokens"],
        }
    )
