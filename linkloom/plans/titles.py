"""Analyses of the words in titles and documents."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import phrases, spelling, vocabulary, words
from linkloom.operators.ranking import top_report_per_group
from linkloom.plans.sql import WORDS, build_query
from linkloom.sources.collection import Collection
from linkloom.sources.writers import write_table
from linkloom.workspace import scratch_path

# Punctuation and whitespace that delimit words in prose.
PROSE_DELIMITERS = " \t,;.?!-:@[](){}_*/"
# The most common function words in English, French, German and Spanish.
PROSE_STOP_WORDS = tuple("the of and to a in is de la le der die und el que".split())

TITLE_TOKENS_SQL = build_query(
    WORDS, "SELECT page_id, pos, token, word, is_stop FROM pieces"
)


def title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title token with its position, normalized word and stop word flag."""
    collection = Collection(spark, data_dir)
    tokens = words.tokenize(
        collection.titles().select("page_id", "title"), "title", collection.delimiters()
    )
    return words.flag_stopwords(
        words.normalize_tokens(tokens), collection.table("stop_words")
    )


DOCUMENT_WORD_COUNT_SQL = rf"""
    SELECT lower(regexp_replace(token, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS word,
           count(*) AS cnt, count(DISTINCT doc_id) AS doc_cnt
    FROM (SELECT doc_id,
                 unnest(regexp_extract_all(text, '[^ \t\r\n,;.?!\-:@\[\](){{}}_*/]+')) AS token
          FROM documents)
    WHERE word NOT IN {PROSE_STOP_WORDS} GROUP BY word"""


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's total count and document frequency across multi-line documents."""
    documents = Collection(spark, data_dir).documents()
    tokenizer = words.Tokenizer(PROSE_DELIMITERS, PROSE_STOP_WORDS, text_col="text")
    return words.document_word_counts(documents, tokenizer)


STOP_LIST_AUDIT_SQL = build_query(
    WORDS,
    """
    SELECT word, copies, count(page_id) AS hit_cnt, count(DISTINCT page_id) AS title_cnt
    FROM (SELECT word, count(*) AS copies FROM stop_words WHERE word IS NOT NULL GROUP BY word)
    LEFT JOIN pieces USING (word) GROUP BY word, copies""",
)


def stop_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens and titles each stop word matches, to identify unused entries."""
    collection = Collection(spark, data_dir)
    return words.audit_stop_list(
        collection.titles(), collection.table("stop_words"), collection.delimiters()
    )


TITLE_CORPUS_PROFILE_SQL = build_query(
    WORDS,
    """
    per_title AS (
        SELECT titles.edition, count(word) FILTER (NOT is_stop) AS kept,
               count(word) FILTER (is_stop) AS dropped
        FROM titles LEFT JOIN pieces USING (page_id) GROUP BY titles.edition, page_id),
    per_word AS (
        SELECT edition AS of_edition, count(*) AS cnt FROM words GROUP BY edition, word)""",
    """
    SELECT edition, count(*) AS title_cnt, count(*) FILTER (kept = 0) AS wordless_cnt,
           sum(kept)::BIGINT AS word_cnt, sum(dropped)::BIGINT AS stop_cnt,
           (SELECT count(*) FROM per_word
            WHERE of_edition IS NOT DISTINCT FROM edition) AS distinct_words,
           (SELECT count(*) FROM per_word
            WHERE of_edition IS NOT DISTINCT FROM edition AND cnt = 1) AS once_words,
           max(kept) AS max_words
    FROM per_title GROUP BY edition""",
)


def title_corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each edition's corpus size, vocabulary and stop word count."""
    collection = Collection(spark, data_dir)
    return vocabulary.profile_editions(collection.titles(), collection.tokenizer())


TOP_WORDS_PER_EDITION_SQL = build_query(
    WORDS,
    """
    SELECT *, row_number() OVER (PARTITION BY edition ORDER BY cnt, word) AS pos
    FROM (SELECT edition, word, count(*) AS cnt FROM words GROUP BY edition, word
          QUALIFY row_number() OVER (PARTITION BY edition ORDER BY cnt DESC, word DESC) <= 10)""",
)


def top_words_per_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent title words in each edition."""
    collection = Collection(spark, data_dir)
    counts = vocabulary.edition_word_counts(collection.titles(), collection.tokenizer())
    return top_report_per_group(counts, ["edition"], ["cnt", "word"])


WORD_FREQUENCY_RANKING_SQL = build_query(
    WORDS,
    """
    SELECT word, cnt, row_number() OVER ranking AS place,
           (sum(cnt) OVER ranking)::BIGINT AS running_cnt,
           running_cnt / sum(cnt) OVER () AS coverage
    FROM word_counts WINDOW ranking AS (ORDER BY cnt DESC, word DESC)""",
)


def word_frequency_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the vocabulary by frequency and compute cumulative coverage at each rank."""
    collection = Collection(spark, data_dir)
    occurrences = collection.tokenizer().occurrences(collection.titles())
    return vocabulary.rank_vocabulary(words.count_words(occurrences))


WORD_FREQUENCY_LAW_FIT_SQL = build_query(
    WORDS,
    """
    SELECT edition, count(*) AS distinct_words, regr_slope(y, x) AS slope,
           regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r_squared
    FROM (SELECT edition, ln(count(*)) AS y,
                 ln(row_number() OVER (PARTITION BY edition ORDER BY count(*) DESC)) AS x
          FROM words GROUP BY edition, word)
    GROUP BY edition HAVING min(y) < max(y)""",
)


def word_frequency_law_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Zipf's law per edition to compare vocabulary concentration."""
    collection = Collection(spark, data_dir)
    return vocabulary.fit_power_law(
        vocabulary.edition_word_counts(collection.titles(), collection.tokenizer())
    )


TITLE_WORD_INDEX_SQL = build_query(
    WORDS,
    """
    SELECT word, (place + 999) // 1000 AS block_no, list(page_id ORDER BY page_id) AS page_ids
    FROM (SELECT *, row_number() OVER (PARTITION BY word ORDER BY page_id) AS place FROM postings)
    GROUP BY word, block_no""",
)


def title_word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an inverted index of title words, with posting lists in blocks of 1,000 page IDs."""
    collection = Collection(spark, data_dir)
    index = vocabulary.build_inverted_index(collection.titles(), collection.tokenizer())
    return write_table(index, scratch_path(spark, "word_index"))


TITLE_WORD_WEIGHTS_SQL = build_query(
    WORDS,
    """
    SELECT page_id, word, cnt, title_cnt,
           cnt * ln((SELECT count(DISTINCT page_id) FROM words) / title_cnt) AS weight
    FROM (SELECT page_id, word, count(*) AS cnt, count(*) OVER (PARTITION BY word) AS title_cnt
          FROM words GROUP BY page_id, word)""",
)


def title_word_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for the words in each title to identify keywords."""
    collection = Collection(spark, data_dir)
    return vocabulary.compute_tf_idf(collection.titles(), collection.tokenizer())


TITLE_COLLOCATIONS_SQL = build_query(
    WORDS,
    """
    SELECT first_word, second_word, count(*) AS cnt,
           cnt * sum(cnt) OVER () / sum(cnt) OVER (PARTITION BY first_word)
               / sum(cnt) OVER (PARTITION BY second_word) AS lift
    FROM (SELECT word AS first_word,
                 lead(word) OVER (PARTITION BY page_id ORDER BY pos) AS second_word
          FROM words)
    WHERE second_word IS NOT NULL GROUP BY first_word, second_word QUALIFY cnt >= 3""",
)


def title_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count title bigrams and compute their lift."""
    collection = Collection(spark, data_dir)
    return phrases.find_collocations(collection.titles(), collection.tokenizer())


FREQUENT_WORD_SETS_SQL = build_query(
    WORDS,
    """
    threshold AS (SELECT greatest(3, (count(*) + 1999) // 2000) AS support FROM titles),
    common AS (
        SELECT * FROM postings
        QUALIFY count(*) OVER (PARTITION BY word) >= (SELECT support FROM threshold)),
    twos AS (
        SELECT page_id, a.word AS word_1, b.word AS word_2
        FROM common AS a JOIN common AS b USING (page_id) WHERE a.word < b.word)""",
    """
    SELECT word_1, word_2, word_3, count(*) AS title_cnt
    FROM (SELECT word_1, word_2, word AS word_3
          FROM twos JOIN common USING (page_id) WHERE word_2 < word
          UNION ALL SELECT word_1, word_2, NULL FROM twos)
    GROUP BY ALL HAVING title_cnt >= (SELECT support FROM threshold)""",
)


def frequent_word_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or three words that co-occur in titles."""
    collection = Collection(spark, data_dir)
    return phrases.find_frequent_itemsets(collection.titles(), collection.tokenizer())


RISING_WORDS_SQL = build_query(
    WORDS,
    """
    monthly AS (
        SELECT date_trunc('month', created_day)::DATE AS month_start, word, count(*) AS cnt
        FROM words WHERE created_day IS NOT NULL GROUP BY ALL)""",
    """
    SELECT now.*, coalesce(was.cnt, 0) AS prev_cnt, (now.cnt + 1) / (prev_cnt + 1) AS growth
    FROM monthly AS now LEFT JOIN monthly AS was
      ON was.word = now.word AND was.month_start + INTERVAL 1 MONTH = now.month_start
    WHERE now.cnt > prev_cnt
    QUALIFY row_number() OVER (
        PARTITION BY now.month_start ORDER BY growth DESC, now.word DESC) <= 10""",
)


def rising_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten title words by month-over-month growth."""
    collection = Collection(spark, data_dir)
    return vocabulary.top_rising_words(collection.titles(), collection.tokenizer())


VOCABULARY_GROWTH_SQL = build_query(
    WORDS,
    "debuts AS (SELECT min(created_day) AS debut FROM words GROUP BY word)",
    """
    SELECT created_day, count(*) AS word_cnt,
           (SELECT count(*) FROM debuts WHERE debut = created_day) AS new_words,
           (SELECT count(*) FROM debuts WHERE debut <= created_day) AS vocabulary
    FROM words WHERE created_day IS NOT NULL GROUP BY created_day""",
)


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of new title words and the cumulative vocabulary size per day."""
    collection = Collection(spark, data_dir)
    return vocabulary.daily_vocabulary_growth(
        vocabulary.daily_word_counts(collection.titles(), collection.tokenizer())
    )


def word_spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a much more frequent word at edit distance 1 for each rare title word, by edition."""
    collection = Collection(spark, data_dir)
    occurrences = collection.tokenizer().occurrences(collection.titles(), "edition")
    return spelling.suggest_spellings(words.count_words(occurrences, "edition"))
