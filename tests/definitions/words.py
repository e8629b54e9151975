"""Reference implementations for title queries, including those that join titles with links."""

import math
import re
from collections import Counter
from datetime import timedelta
from itertools import combinations, pairwise
from os.path import commonprefix
from statistics import correlation, linear_regression

from linkloom.plans.titles import PROSE_DELIMITERS, PROSE_STOP_WORDS
from tests.definitions.data import (
    top_n_counts,
    blocks,
    reference_implementation,
    group_by_key,
    report,
    statistics,
    tokens,
    word_of,
)


@reference_implementation("word cnt", "stream_title_count", "order_results")
def title_count(data):
    return data.word_counts.items()


@reference_implementation("word cnt pos")
def top_titles(data):
    return report(data.word_counts)


@reference_implementation("Mean Sum Min Max Var")
def top_n_statistics(data):
    return [statistics(data.word_counts.values()).values()]


@reference_implementation("stat value")
def statistics_rows(data):
    return statistics(data.word_counts.values()).items()


@reference_implementation("stat value pos")
def top_title_statistics(data):
    return [(*row, pos) for pos, row in enumerate(statistics_rows(data), 1)]


@reference_implementation("page_id pos token")
def tokenize(data):
    return [
        (title.page, *token)
        for title in data.titles
        for token in enumerate(title.tokens, 1)
    ]


@reference_implementation("page_id pos token word")
def normalize_tokens(data):
    return [(*row, word_of(row[2])) for row in tokenize(data)]


@reference_implementation("page_id pos token word")
def remove_stopwords(data):
    return [row for row in normalize_tokens(data) if row[3] not in data.stop_list]


@reference_implementation("page_id pos token word is_stop")
def title_tokens(data):
    return [(*row, row[3] in data.stop_list) for row in normalize_tokens(data)]


@reference_implementation("word cnt")
def count_words(data):
    return Counter(row[3] for row in normalize_tokens(data)).items()


@reference_implementation("word cnt doc_cnt")
def document_word_count(data):
    tokenized_docs = (
        map(word_of, tokens(row[1], PROSE_DELIMITERS)) for row in data.rows["documents"]
    )
    counts = group_by_key(
        item for words in tokenized_docs for item in Counter(words).items()
    )
    content_words = counts.keys() - set(PROSE_STOP_WORDS)
    return [(word, sum(counts[word]), len(counts[word])) for word in content_words]


@reference_implementation("word copies hit_cnt title_cnt")
def stop_list_audit(data):
    for word, entry_count in data.stop_list.items():
        hit_counts = [
            title.pieces.count(word) for title in data.titles if word in title.pieces
        ]
        yield word, entry_count, sum(hit_counts), len(hit_counts)


@reference_implementation(
    "edition title_cnt wordless_cnt word_cnt max_words stop_cnt distinct_words once_words"
)
def title_corpus_profile(data):
    for edition, titles in group_by_key(
        (title.edition, title) for title in data.titles
    ).items():
        lengths = [len(title.words) for title in titles]
        stop_count = sum(len(title.pieces) for title in titles) - sum(lengths)
        counts = list(
            Counter(word for title in titles for word in title.words).values()
        )
        length_stats = len(lengths), lengths.count(0), sum(lengths), max(lengths)
        yield edition, *length_stats, stop_count, len(counts), counts.count(1)


@reference_implementation("edition word cnt pos")
def top_words_per_edition(data):
    editions = data.word_counts_by("edition")
    return [
        (edition, *row)
        for edition, counts in editions.items()
        for row in report(counts)
    ]


@reference_implementation("word cnt place running_cnt coverage")
def word_frequency_ranking(data):
    running_count, total = 0, data.word_counts.total()
    for rank, (word, count) in enumerate(top_n_counts(data.word_counts), 1):
        running_count += count
        yield word, count, rank, running_count, running_count / total


@reference_implementation("edition distinct_words slope intercept r_squared")
def word_frequency_law_fit(data):
    for edition, counts in data.word_counts_by("edition").items():
        ys = [math.log(count) for _, count in top_n_counts(counts)]
        xs = [math.log(rank + 1) for rank in range(len(ys))]
        if len(set(ys)) > 1:
            yield edition, len(ys), *linear_regression(xs, ys), correlation(xs, ys) ** 2


@reference_implementation("word block_no page_ids")
def title_word_index(data):
    return [
        (word, *block)
        for word, pages in data.pages_by_word().items()
        for block in blocks(pages)
    ]


@reference_implementation("page_id word cnt title_cnt weight")
def title_word_weights(data):
    postings = data.pages_by_word()
    num_nonempty = sum(bool(title.words) for title in data.titles)
    for title in data.titles:
        for word, term_freq in Counter(title.words).items():
            doc_freq = len(postings[word])
            yield title.page, word, term_freq, doc_freq, term_freq * math.log(
                num_nonempty / doc_freq
            )


@reference_implementation("first_word second_word cnt lift")
def title_collocations(data):
    bigrams = [bigram for title in data.titles for bigram in pairwise(title.words)]
    first_counts, second_counts = map(Counter, zip(*bigrams, strict=True))
    for (first, second), count in Counter(bigrams).items():
        if count >= 3:
            yield first, second, count, count * len(bigrams) / (
                first_counts[first] * second_counts[second]
            )


@reference_implementation("word_1 word_2 word_3 title_cnt")
def frequent_word_sets(data):
    min_support = max(3, len(data.titles) / 2_000)
    frequent_words = {
        word
        for word, pages in data.pages_by_word().items()
        if len(pages) >= min_support
    }
    itemset_counts = Counter(
        (*words, None)[:3]
        for title in data.titles
        for size in (2, 3)
        for words in combinations(
            sorted(frequent_words.intersection(title.words)), size
        )
    )
    return [
        (*words, count)
        for words, count in itemset_counts.items()
        if count >= min_support
    ]


@reference_implementation("month_start word cnt prev_cnt growth")
def rising_words(data):
    months = data.word_counts_by("month")
    for month in months.keys() - {None}:
        current, previous = months[month], months.get(
            (month - timedelta(1)).replace(day=1), Counter()
        )
        growth_ratios = {
            word: (current[word] + 1) / (previous[word] + 1)
            for word in current - previous
        }
        for word, growth in top_n_counts(growth_ratios, 10):
            yield month, word, current[word], previous[word], growth


@reference_implementation("created_day word_cnt new_words vocabulary")
def vocabulary_growth(data):
    daily_counts = data.word_counts_by("day")
    vocabulary = set()
    for day in sorted(daily_counts.keys() - {None}):
        new_words = daily_counts[day].keys() - vocabulary
        vocabulary |= new_words
        yield day, daily_counts[day].total(), len(new_words), len(vocabulary)


@reference_implementation("created_day word cnt")
def stream_daily_top_words(data):
    daily_counts = data.word_counts_by("day")
    return [
        (day, *row)
        for day, counts in daily_counts.items()
        if day
        for row in top_n_counts(counts, 10)
    ]


@reference_implementation("page_id edition title in_degree pos")
def top_pages_per_edition(data):
    title_by_page = {title.page: title.text for title in data.titles}
    for edition, pages in group_by_key(
        (title.edition, title.page) for title in data.titles
    ).items():
        for page, degree, pos in report(data.old.degrees_of(pages)):
            yield page, edition, title_by_page[page], degree, pos


@reference_implementation("grain edition month_start page_cnt orphan_cnt orphan_rate")
def orphan_rate_by_cohort(data):
    cohorts = group_by_key(
        (cohort, data.old.degrees[title.page] == 0)
        for title in data.titles
        for cohort in [
            ("month", title.edition, title.month),
            ("edition", title.edition, None),
            ("all", None, None),
        ]
        if title.page in data.old.degrees
    )
    return [
        (*cohort, len(flags), sum(flags), sum(flags) / len(flags))
        for cohort, flags in cohorts.items()
    ]


@reference_implementation("word page_cnt link_total orphan_cnt top_page_id")
def link_weighted_words(data):
    for word, pages in data.pages_by_word().items():
        if degrees := data.old.degrees_of(pages):
            counts = list(degrees.values())
            yield word, len(counts), sum(counts), counts.count(0), top_n_counts(
                degrees
            )[0][0]


@reference_implementation("page_id word linker_cnt place")
def inlink_context_words(data):
    words = {title.page: set(title.words) for title in data.titles}
    for page, linkers in data.old.linkers.items():
        counts = Counter(
            word for src in set(linkers) - {page} for word in words.get(src, ())
        )
        yield from (
            (page, *row, rank) for rank, row in enumerate(top_n_counts(counts, 5), 1)
        )


@reference_implementation("member_id page_id shared_words in_degree place")
def league_similar_titles(data):
    words = {title.page: set(title.words) for title in data.titles}
    for member in data.leagues["main"] & words.keys():
        overlaps = {
            page: len(terms & words[member])
            for page, terms in words.items()
            if page != member
        }
        scores = {
            page: (count, data.old.degrees[page])
            for page, count in overlaps.items()
            if count
        }
        for rank, (page, score) in enumerate(top_n_counts(scores, 10), 1):
            yield member, page, *score, rank


@reference_implementation("orphan_id word host_id in_degree")
def orphan_link_suggestions(data):
    hosts = {
        word: +Counter(data.old.degrees_of(pages))
        for word, pages in data.pages_by_word().items()
    }
    for title in data.titles:
        if title.page in data.old.orphans:
            rarity = {word: -len(hosts[word]) for word in title.words if hosts[word]}
            for word, _ in top_n_counts(rarity, 1):
                yield from (
                    (title.page, word, *host) for host in top_n_counts(hosts[word], 3)
                )


@reference_implementation("src dst link_cnt moved_cnt")
def same_title_page_merge(data):
    groups = group_by_key(
        ((title.edition, title.form), title.page) for title in data.titles if title.form
    )
    canonical_ids = {}
    for pages in groups.values():
        canonical_ids |= dict.fromkeys(
            pages, max(pages, key=lambda page: (data.old.degrees[page], page))
        )
    remapped = (
        (tuple(canonical_ids.get(node, node) for node in link), link)
        for link in data.old.links
    )
    return [
        (*new, len(old), len(old) - old.count(new))
        for new, old in group_by_key(remapped).items()
    ]


@reference_implementation("edition prefix place page_id in_degree")
def title_autocomplete(data):
    matches = group_by_key(
        ((title.edition, title.form[: end + 1]), title.page)
        for title in data.titles
        for end in range(len(title.form))
    )
    for (edition, prefix), pages in matches.items():
        if len(prefix) == 1 or len(matches[edition, prefix[:-1]]) > 10:
            top_pages = top_n_counts(
                {page: data.old.degrees[page] for page in pages}, 10
            )
            yield from (
                (edition, prefix, rank, *row) for rank, row in enumerate(top_pages, 1)
            )


@reference_implementation("edition word cnt suggestion suggestion_cnt")
def word_spelling_suggestions(data):
    def is_within_one_edit(left, right):
        offset = len(commonprefix([left, right]))
        return any(
            left[offset + a :] == right[offset + b :]
            for a, b in [(1, 1), (1, 0), (0, 1)]
        )

    for edition, counts in data.word_counts_by("edition").items():
        words = {
            word: n for word, n in counts.items() if re.fullmatch("[^0-9]{4,}", word)
        }
        for word, count in words.items():
            candidates = (other for other, n in words.items() if n >= 10 * count)
            suggestions = {
                other: words[other]
                for other in candidates
                if is_within_one_edit(word, other)
            }
            yield from (
                (edition, word, count, *row) for row in top_n_counts(suggestions, 1)
            )


@reference_implementation("key cnt")
def read_counts(data):
    return [entry[1:] for entry in data.saved_words]


def _top_entries_per_run(entries):
    runs = group_by_key((run, (count, key)) for run, key, count in set(entries))
    return [
        (run, pos, key, count)
        for run, run_entries in runs.items()
        for pos, (count, key) in enumerate(sorted(run_entries)[-10:], 1)
    ]


@reference_implementation("run_name pos word cnt")
def saved_top_words(data):
    return _top_entries_per_run(data.saved_words)


@reference_implementation("run_name pos page_id in_degree")
def saved_top_links(data):
    return _top_entries_per_run(data.saved_links)


@reference_implementation("run_name kept_cnt top_mean top_sum top_min top_max top_var")
def saved_run_statistics(data):
    runs = group_by_key((run, count) for run, _, _, count in saved_top_words(data))
    return [
        (run, len(counts), *statistics(counts).values()) for run, counts in runs.items()
    ]


@reference_implementation("word saved_cnt added_cnt cnt")
def word_counts_merge(data):
    saved_counts = group_by_key(entry[1:] for entry in set(data.saved_words))
    for word in saved_counts.keys() | data.word_counts.keys():
        subtotals = sum(saved_counts[word]), data.word_counts[word]
        yield word, *subtotals, sum(subtotals)
