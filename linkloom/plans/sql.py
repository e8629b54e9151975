"""Shared common table expressions (CTEs) for the analyses' DuckDB reference queries."""

# Tokenized titles. pieces: all tokens. words: tokens excluding stop words.
WORDS = r"""
token_rule AS (
    SELECT '[^\r\n' || coalesce(string_agg(format('\x{{{:x}}}', unicode(c)), ''), '') || ']+' AS run
    FROM (SELECT unnest(regexp_extract_all(chars, '.')) AS c FROM delimiter_lines)),
split_titles AS (SELECT titles.*, regexp_extract_all(title, run) AS tokens FROM titles, token_rule),
pieces AS (
    SELECT *, EXISTS (FROM stop_words WHERE stop_words.word = cleaned.word) AS is_stop
    FROM (
        SELECT *, lower(regexp_replace(token, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS word
        FROM (
            SELECT page_id, edition, timezone('UTC', created_at)::DATE AS created_day,
                   generate_subscripts(tokens, 1) AS pos, unnest(tokens) AS token
            FROM split_titles)) AS cleaned),
words AS (SELECT * FROM pieces WHERE NOT is_stop),
word_counts AS (SELECT word, count(*) AS cnt FROM words GROUP BY word),
postings AS (SELECT DISTINCT page_id, word FROM words)"""

# The stored crawl. edges: all links. arcs: deduplicated links, excluding self-loops.
GRAPH = """
edges AS (
    SELECT * FROM (SELECT page_id AS src, unnest(links) AS dst FROM page_links)
    WHERE dst IS NOT NULL),
arcs AS (SELECT DISTINCT src, dst FROM edges WHERE src <> dst),
nodes AS (SELECT page_id FROM page_links UNION SELECT dst FROM edges),
degrees AS (
    SELECT page_id, count(dst) AS in_degree
    FROM nodes LEFT JOIN edges ON dst = page_id GROUP BY page_id)"""

# The latest crawl. checked_lines: all lines, with a rejection reason for malformed ones.
CRAWL = r"""
line_fields AS (
    SELECT *, list_transform(
        list_prepend(
            split_part(line, ':', 1), regexp_extract_all(split_part(line, ':', 2), '[^ \t]+')),
        lambda id: try_cast(
            regexp_extract(id, '^[\x00-\x20]*([+-]?[0-9]+)[\x00-\x20]*$', 1) AS BIGINT)) AS ids
    FROM link_lines),
checked_lines AS (
    SELECT *, CASE
        WHEN regexp_full_match(coalesce(line, ''), '[\x00-\x20]*') THEN 'blank'
        WHEN NOT contains(line, ':') THEN 'no_colon'
        WHEN ids[1] IS NULL THEN 'bad_source'
        WHEN list_count(ids) < len(ids) THEN 'bad_target' END AS reason
    FROM line_fields),
crawl AS (
    SELECT line_id, fetched_at, ids[1] AS page_id, ids[2:] AS links
    FROM checked_lines WHERE reason IS NULL),
crawl_edges AS (SELECT page_id AS src, unnest(links) AS dst FROM crawl),
crawl_degrees AS (
    SELECT page_id, count(dst) AS in_degree
    FROM (SELECT page_id FROM crawl UNION SELECT dst FROM crawl_edges)
    LEFT JOIN crawl_edges ON dst = page_id GROUP BY page_id)"""

LEAGUES = """
listed AS (
    SELECT DISTINCT league, try_cast(entry AS BIGINT) AS page_id
    FROM league_lines WHERE try_cast(entry AS BIGINT)::VARCHAR = entry),
main_league AS (SELECT page_id FROM listed WHERE league = 'main')"""

EVENTS = """
edits AS (
    SELECT DISTINCT * FROM link_events
    WHERE src IS NOT NULL AND dst IS NOT NULL AND event_at IS NOT NULL
      AND op IN ('add', 'remove'))"""

# Current links after applying all events. Depends on the GRAPH and EVENTS CTEs.
CURRENT_LINKS = """
current_links AS (
    SELECT src, dst, event_at AS added_at FROM edits
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY event_at DESC, event_id DESC) = 1
        AND op = 'add'
    UNION
    SELECT src, dst, NULL FROM edges ANTI JOIN edits USING (src, dst))"""

SAVED_WORDS = r"""
saved_words AS (
    SELECT DISTINCT run_name, regexp_replace(line, '\t[^\t]*$', '') AS word,
           try_cast(regexp_extract(line, '\t([+-]?[0-9]+)$', 1) AS BIGINT) AS cnt
    FROM saved_word_lines WHERE cnt IS NOT NULL)"""

SAVED_LINKS = r"""
saved_links AS (
    SELECT DISTINCT run_name, try_cast(split_part(line, chr(9), 1) AS BIGINT) AS page_id,
           try_cast(split_part(line, chr(9), 2) AS BIGINT) AS cnt
    FROM saved_link_lines
    WHERE regexp_full_match(line, '[+-]?[0-9]+\t[+-]?[0-9]+')
      AND page_id IS NOT NULL AND cnt IS NOT NULL)"""


def build_query(*parts: str) -> str:
    """Build a WITH query from CTE definitions followed by a final SELECT."""
    return f"WITH {','.join(parts[:-1])}\n{parts[-1]}"


def top_statistics_sql(table: str, count_col: str, n: int) -> str:
    """Build a SELECT returning (pos, stat, value) for the top ``n`` values of ``count_col``."""
    return f"""
    SELECT unnest(range(1, 6)) AS pos, unnest(['Mean', 'Sum', 'Min', 'Max', 'Var']) AS stat,
           unnest([mean, sum(c), min(c), max(c),
                   (sum((c - mean) * (c - mean)) + ({n} - count(*)) * mean * mean) // {n}
           ])::BIGINT AS value
    FROM (SELECT c, sum(c) OVER () // {n} AS mean
          FROM (SELECT {count_col} AS c FROM {table} ORDER BY c DESC LIMIT {n}))
    GROUP BY mean"""
