"""Tests for repeated passage removal against a brute-force sliding-window reference."""

import random

import pytest

from milepost.llm.queries import repeated_passages
from milepost.llm.repeated_phrases import (
    PhraseSearchConfig,
    assign_shards,
    passage_partition_key,
    remove_repeated_phrases,
)
from milepost.sql_text import equivalent_sql
from tests.llm.corpora import (
    documents,
    generate_text,
    run_corpus_sql,
    with_colliding_columns,
    split_words,
)
from tests.support import assert_same_rows


def remove_repeats_brute_force(rows: list[tuple], window: int) -> list[tuple]:
    """Return each row's ID, remaining text, word counts and removed positions. Expects ordered rows."""
    seen, result = set(), []
    for doc_id, text in rows:
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (phrase := " ".join(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(phrase)
        remaining = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        result.append((doc_id, remaining, len(words), len(removed), sorted(removed)))
    return sorted(result, key=repr)


def remove_repeats_with_automata(docs, config: PhraseSearchConfig) -> list[tuple]:
    result = [
        (
            *row[:4],
            [position for start, end in row.removed for position in range(start, end)],
        )
        for row in remove_repeated_phrases(docs, config).collect()
    ]
    return sorted(result, key=repr)


@pytest.mark.parametrize(
    "search",
    [
        PhraseSearchConfig(),
        PhraseSearchConfig(
            window=20, shard_bytes=3_000, automaton_words=200, crowded_windows=12
        ),
        PhraseSearchConfig(window=5, shard_bytes=1_000, crowded_windows=0),
        PhraseSearchConfig(
            window=5, shard_bytes=1_000, crowded_windows=6, band_shards=3
        ),
        PhraseSearchConfig(window=1, shard_bytes=5_000),
    ],
)
def test_matches_brute_force_on_overlapping_excerpts_and_periodic_texts(spark, search):
    rng = random.Random(5)
    source_words = split_words(generate_text(5, 150))

    def generate_text_with_excerpts(seed: int) -> str:
        starts = rng.sample(range(150), 2)
        first, second = (
            " ".join(source_words[start : start + rng.randint(15, 45)])
            for start in starts
        )
        return f"{first}\n{generate_text(seed, rng.randint(0, 30))}\t {second}"

    texts = [generate_text_with_excerpts(seed) for seed in range(100, 160)] + [
        "ha " * 70,
        "ha ho " * 30,
        "ha " * 20,
    ]
    rows = list(
        enumerate(texts + [generate_text(seed, 200, n_distinct=2) for seed in range(6)])
    )
    assert remove_repeats_with_automata(
        documents(spark, rows[::-1]), search
    ) == remove_repeats_brute_force(rows, search.window)


def test_handles_edge_case_rows(spark):
    short_text = generate_text(6, 19)
    passage = "größe 😀 " + generate_text(7, 18)
    long_text = generate_text(8, 90_000, 200_000)
    rows = [
        (-1, None),
        (0, ""),
        (1, " \n"),
        (2, short_text),
        (3, short_text),
        (4, passage),
        (4, passage),
    ]
    rows += [
        (5, long_text),
        (6, f"before {long_text} after"),
        (7, passage.upper()),
        (None, passage),
    ]
    docs = with_colliding_columns(documents(spark, rows), "n_words")
    assert remove_repeats_with_automata(
        docs, PhraseSearchConfig(shard_bytes=100_000)
    ) == remove_repeats_brute_force(rows, 20)


def test_phrases_do_not_cross_document_boundaries(spark):
    rows = [(1, "a b c"), (2, "a b c"), (3, "x y a"), (4, "b c z")]
    assert remove_repeats_with_automata(
        documents(spark, rows), PhraseSearchConfig(window=3)
    ) == remove_repeats_brute_force(rows, 3)


def test_heavily_duplicated_row_is_distributed_across_shards(spark):
    rows = [(1, generate_text(15, 30))] * 900
    config = PhraseSearchConfig(shard_bytes=20_000)
    shard_sizes_df = (
        assign_shards(documents(spark, rows), config.shard_bytes)
        .groupBy("shard")
        .count()
    )
    assert max(size for _, size in shard_sizes_df.collect()) < 200
    assert remove_repeats_with_automata(
        documents(spark, rows), config
    ) == remove_repeats_brute_force(rows, config.window)


def test_keeps_first_occurrence_of_passage_repeated_in_every_band(spark):
    rows = [
        (doc_id, f"{generate_text(doc_id, 10)} {generate_text(999, 25)}")
        for doc_id in range(150)
    ]
    rows.append((None, generate_text(999, 25)))
    config = PhraseSearchConfig(shard_bytes=1_000, crowded_windows=10, band_shards=4)
    assert remove_repeats_with_automata(
        documents(spark, rows), config
    ) == remove_repeats_brute_force(rows, config.window)


def test_phrase_in_every_shard_is_partitioned_by_band(spark):
    hot_phrase_df = spark.range(100).selectExpr(
        "id shard", "CAST(NULL AS LONG) anchor", "'a' passage"
    )
    band_sizes_df = hot_phrase_df.groupBy(
        passage_partition_key(PhraseSearchConfig(band_shards=10))
    ).count()
    assert [size for _, size in band_sizes_df.collect()] == [10] * 10


def test_regular_and_hot_phrases_reuse_shard_search_exchange(spark):
    deduped_df = remove_repeated_phrases(
        documents(spark, [(doc_id, generate_text(1, 30)) for doc_id in range(400)])
    )
    deduped_df.collect()
    plan = deduped_df._jdf.queryExecution().executedPlan().toString()
    assert any(
        "ReusedExchange" in line and "(route#" in line for line in plan.splitlines()
    )


def test_handles_empty_input(spark):
    assert remove_repeated_phrases(documents(spark, [])).collect() == []


def test_query_matches_equivalent_sql(spark, medium_dir):
    expected = run_corpus_sql(medium_dir, equivalent_sql(repeated_passages))
    assert_same_rows(repeated_passages(spark, medium_dir), expected)
