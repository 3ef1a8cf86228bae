"""Predict an edition's product line from its title and blurb."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presstally.operators.joins import fan_out_join, salted_join
from presstally.storage import materialize

# Log odds are summed as fixed-point integers so that results do not depend on summation order.
FIXED_POINT_SCALE = 2**30


def predict_product_lines(title_catalog: DataFrame, holdout_start: date) -> DataFrame:
    """Return `predicted_line` and `confidence` for catalog entries outside the training set.

    `role` is `unlabelled` for entries with no product line, or `held_out` for labelled entries
    published on or after `holdout_start`. The holdout set measures accuracy on new books.

    The model is naive Bayes with add-one smoothing, stored as a table of counts per word and line
    with no size limit. Entries are scored by joining their words to that table. Candidates are
    the lines that share a word with the entry, plus the most frequent line. Blurb words are
    deduplicated so that a long blurb does not outweigh the title.
    """
    role = (
        F.when(F.isnull("product_line"), "unlabelled")
        .when(F.col("pub_date") >= holdout_start, "held_out")
        .otherwise("training")
    )
    words = F.concat(_tokenize("title"), F.array_distinct(_tokenize("blurb")))
    entries = title_catalog.withColumns({"role": role, "words": words})
    training_df = entries.filter("role = 'training'")
    scoring_df = entries.filter("role <> 'training'")
    word_counts = materialize(
        training_df.select("product_line", F.explode("words").alias("word"))
        .groupBy("word", F.col("product_line").alias("line"))
        .agg(F.count("*").alias("uses"))
    )
    priors = materialize(_line_priors(training_df, word_counts))
    scores = _score_candidate_lines(
        scoring_df.select("row_ord", "words"), word_counts, priors
    )
    top_score = F.max("score").over(Window.partitionBy("row_ord"))
    predictions = (
        scores.withColumn("behind", top_score - F.col("score"))
        .groupBy("row_ord")
        .agg(
            F.expr("min(struct(behind, line)).line AS predicted_line"),
            F.expr(
                f"{FIXED_POINT_SCALE} / sum(bigint({FIXED_POINT_SCALE} * exp(-behind / {FIXED_POINT_SCALE}))) AS confidence"
            ),
        )
    )
    return scoring_df.join(predictions, "row_ord", "left").selectExpr(
        "row_ord",
        "role",
        "product_line",
        "predicted_line",
        "coalesce(confidence, 0) AS confidence",
    )


def _line_priors(training_df: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Compute each line's log `prior` and its log normaliser (`cost`) per in-vocabulary word."""
    vocab_size = word_counts.agg(F.count_distinct("word")).scalar()
    books = training_df.selectExpr("product_line AS line", "1 AS books", "0 AS uses")
    return (
        books.union(word_counts.selectExpr("line", "0", "uses"))
        .groupBy("line")
        .agg(F.sum("books").alias("books"), F.sum("uses").alias("uses"))
        .select(
            "line",
            _fixed_point_log(F.col("books")).alias("prior"),
            _fixed_point_log(F.greatest(F.col("uses") + vocab_size, F.lit(1))).alias(
                "cost"
            ),
        )
    )


def _score_candidate_lines(
    entries: DataFrame, word_counts: DataFrame, priors: DataFrame
) -> DataFrame:
    """Compute the naive Bayes `score` for each entry and candidate `line`."""
    majority_line = priors.agg(F.expr("min(struct(-prior, line)).line")).scalar()
    # Add a row per word under the most frequent line to count each entry's in-vocabulary words.
    vocab_rows = (
        word_counts.select("word")
        .distinct()
        .select("word", majority_line, F.lit(0), F.lit(1))
    )
    model = word_counts.select(
        "word", "line", _fixed_point_log(F.col("uses") + 1), F.lit(0)
    ).union(vocab_rows)
    model = materialize(model.toDF("word", "line", "evidence", "known"))

    words = entries.select("row_ord", F.explode("words").alias("word"))
    evidence = materialize(
        fan_out_join(words, model, ["word"], "inner")
        .select("row_ord", "line", "evidence", "known")
        .union(entries.select("row_ord", majority_line, F.lit(0), F.lit(0)))
        .groupBy("row_ord", "line")
        .agg(F.sum("evidence").alias("evidence"), F.sum("known").alias("known"))
    )
    in_vocab_count = F.sum("known").over(Window.partitionBy("row_ord"))
    score = F.col("prior") + F.col("evidence") - in_vocab_count * F.col("cost")
    return salted_join(evidence, priors, ["line"], "inner").select(
        "row_ord", "line", score.alias("score")
    )


def _fixed_point_log(value: Column) -> Column:
    return (F.ln(value) * FIXED_POINT_SCALE).cast("bigint")


def _tokenize(column: str) -> Column:
    return F.regexp_extract_all(
        F.lower(F.coalesce(column, F.lit(""))), F.lit(r"([\p{L}\p{N}]+)")
    )
