"""Analyses of the title vocabulary: its size, frequency distribution and trends over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    log,
    posexplode,
    posexplode_outer,
    regr_intercept,
    regr_r2,
    regr_slope,
    size,
    year,
)

from linkloom.functions.arrays import or_empty
from linkloom.functions.dates import utc_day, utc_month
from linkloom.functions.integers import sum_where
from linkloom.functions.text import tokens
from linkloom.operators.ordered import OrderedGroups
from linkloom.operators.ranking import top_n_per_group
from linkloom.operators.skew import explode_range, skew_join
from linkloom.operators.words import Tokenizer, count_words
from linkloom.workspace import materialize_with_metrics


def edition_word_counts(titles: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Count words per edition as (edition, word, cnt). Null editions form their own group."""
    return count_words(tokenizer.occurrences(titles, "edition"), "edition")


def daily_word_counts(titles: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Count words per day as (created_day, word, cnt), excluding titles with no creation time."""
    day = utc_day("created_at").alias("created_day")
    dated_titles = titles.where("created_at IS NOT NULL")
    return count_words(tokenizer.occurrences(dated_titles, day), "created_day")


def profile_editions(titles: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Count each edition's titles, words, stop words and distinct words.

    Title-level metrics are counted on each title's first exploded row, so one scan is enough.
    """
    token_cnt = size(or_empty(tokens(tokenizer.text_col, tokenizer.delimiters)))
    with_counts = tokenizer.with_words(titles).withColumns(
        {"size": size("words"), "dropped": token_cnt - size("words")}
    )
    words = with_counts.select(
        "edition", "size", "dropped", posexplode_outer("words").alias("pos", "word")
    )
    is_first = coalesce("pos", lit(0)) == 0
    is_word = col("word").isNotNull()
    word_stats = words.groupBy("edition", "word").agg(
        count("word").alias("cnt"),
        count_if(is_first).alias("titles"),
        sum_where(is_first, "dropped").alias("dropped"),
        F.max("size").alias("size"),
    )
    return word_stats.groupBy("edition").agg(
        F.sum("titles").alias("title_cnt"),
        sum_where(~is_word, "titles").alias("wordless_cnt"),
        F.sum("cnt").alias("word_cnt"),
        F.sum("dropped").alias("stop_cnt"),
        count("word").alias("distinct_words"),
        count_if(col("cnt") == 1).alias("once_words"),
        F.max("size").cast("long").alias("max_words"),
    )


def rank_vocabulary(counts: DataFrame) -> DataFrame:
    """Rank all words by descending (cnt, word), adding a running count and cumulative coverage."""
    counts, total = materialize_with_metrics(counts, F.sum("cnt"))
    ranked = (
        OrderedGroups.of(counts, [], ["cnt", "word"], descending=True)
        .with_row_number("place")
        .with_running_sum("running_cnt", col("cnt"))
    )
    return ranked.rows.withColumn("coverage", col("running_cnt") / lit(total))


def fit_power_law(counts: DataFrame) -> DataFrame:
    """Fit ln(count) against ln(rank) by least squares in each edition, one point per word.

    The order of words with equal counts does not affect the fit, so ranks are generated from a
    histogram of the counts, which avoids sorting the vocabulary.
    """
    edition_window = Window.partitionBy("edition")
    histogram = (
        counts.groupBy("edition", "cnt")
        .agg(count("*").alias("ties"))
        .withColumn("last", F.sum("ties").over(edition_window.orderBy(desc("cnt"))))
        .withColumn("levels", count("*").over(edition_window))
        .where("levels > 1")
    )
    points = explode_range(histogram, expr("last - ties + 1"), col("last"), "rank")
    y, x = log("cnt"), log("rank")
    return points.groupBy("edition").agg(
        count("*").alias("distinct_words"),
        regr_slope(y, x).alias("slope"),
        regr_intercept(y, x).alias("intercept"),
        regr_r2(y, x).alias("r_squared"),
    )


def top_rising_words(titles: DataFrame, tokenizer: Tokenizer, n: int = 10) -> DataFrame:
    """Return each month's top ``n`` words by month-over-month growth, (cnt + 1) / (prev_cnt + 1)."""
    month = utc_month("created_at").alias("month_start")
    dated_titles = titles.where("created_at IS NOT NULL")
    counts = count_words(tokenizer.occurrences(dated_titles, month), "month_start")
    month_index = year("month_start") * 12 + F.month("month_start")
    prev_month_window = (
        Window.partitionBy("word").orderBy(month_index).rangeBetween(-1, -1)
    )
    rising_words = (
        counts.withColumn(
            "prev_cnt", coalesce(F.sum("cnt").over(prev_month_window), lit(0))
        )
        .where("cnt > prev_cnt")
        .withColumn("growth", (col("cnt") + 1) / (col("prev_cnt") + 1))
    )
    return top_n_per_group(rising_words, ["month_start"], ["growth", "word"], n).drop(
        "place"
    )


def daily_vocabulary_growth(daily_counts: DataFrame) -> DataFrame:
    """Compute each day's word occurrences, new word count and cumulative vocabulary size.

    In both windows, each partition holds at most one row per day.
    """
    is_new = col("created_day") == F.min("created_day").over(Window.partitionBy("word"))
    daily_totals = (
        daily_counts.withColumn("is_new", is_new)
        .groupBy("created_day")
        .agg(F.sum("cnt").alias("word_cnt"), count_if("is_new").alias("new_words"))
    )
    return daily_totals.withColumn(
        "vocabulary", F.sum("new_words").over(Window.orderBy("created_day"))
    )


def build_inverted_index(
    titles: DataFrame, tokenizer: Tokenizer, block_size: int = 1_000
) -> DataFrame:
    """Build each word's ascending posting list, split into blocks: (word, block_no, page_ids)."""
    postings = OrderedGroups.of(
        titles,
        ["word"],
        ["page_id"],
        expand=lambda df: tokenizer.distinct_words(df, "page_id"),
    )
    return postings.blocks("page_ids", block_size)


def compute_tf_idf(titles: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Weight each title's words by TF-IDF. Only titles with at least one word count as documents."""
    distinct_words = posexplode(array_distinct("words")).alias("pos", "word")
    doc_frequencies = (
        tokenizer.with_words(titles)
        .select(distinct_words)
        .groupBy("word")
        .agg(count("*").alias("title_cnt"), count_if(col("pos") == 0).alias("opens"))
    )
    doc_frequencies, num_docs = materialize_with_metrics(
        doc_frequencies, F.sum("opens")
    )
    term_counts = tokenizer.counted_words(titles, "page_id")
    weight = col("cnt") * log(lit(num_docs) / col("title_cnt"))
    return skew_join(term_counts, doc_frequencies.drop("opens"), "word").withColumn(
        "weight", weight
    )
