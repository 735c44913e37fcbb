"""Test the similarity join against a brute-force comparison of all document pairs."""

from collections import Counter
from functools import partial
from itertools import combinations

import pytest

from demandloom.literals import create_local_df
from demandloom.llm import chosen_path, exact_links, queries
from demandloom.llm.chosen_path import JaccardJoinConfig
from demandloom.llm.scratch import ScratchSpace
from tests.llm.corpus import (
    TextGenerator,
    components,
    documents,
    jaccard,
    lower_ascii,
    rank,
    read_table_rows,
    split_words,
)


def find_similar_pairs(sets):
    return [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if jaccard(sets[a], sets[b]) >= 0.8
    ]


def brute_force_dedup(rows):
    tokenized = [split_words(lower_ascii(text)) for _, text in rows]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}
        for words in tokenized
    ]
    links = find_similar_pairs(shingle_sets)
    clusters = components(range(len(rows)), links)
    degrees = Counter(n for link in links for n in link)
    return Counter(
        (doc_id, min((rows[member][0] for member in clusters[n]), key=rank), degrees[n])
        for n, (doc_id, _) in enumerate(rows)
    )


def corpus():
    generator = TextGenerator(16)
    original = generator.text(150)
    passage = generator.text(60)
    long_text = generator.text(20_000)
    unique_words = [f"w{i}" for i in range(104)]
    texts = [
        *(generator.edited(original, generator.randint(0, 4)) for _ in range(60)),
        *(f"{passage} {generator.text(generator.randint(5, 40))}" for _ in range(60)),
        *(generator.text(generator.randint(1, 80), "south") for _ in range(30)),
        # The first two are exactly at the Jaccard threshold; the third is below it against both.
        *(
            " ".join(words)
            for words in (unique_words, unique_words[:84], unique_words[21:])
        ),
        *["Two words", "two\nWORDS", "two words more", None, None, "", " "],
        long_text,
    ]
    generator.shuffle(texts)
    return [*enumerate(texts), *[(500, "a repeated row")] * 2, (None, long_text + " x")]


@pytest.mark.parametrize(
    "brute_force", [256, 12], ids=["small buckets", "large buckets"]
)
def test_clusters_and_link_counts_match_brute_force(spark, brute_force):
    rows = corpus()
    docs = documents(spark, rows, "key", "signature", "class_id")
    clusters = chosen_path.cluster_near_duplicates(
        docs, JaccardJoinConfig(brute_force=brute_force)
    ).collect()
    assert Counter((row.doc_id, row.class_id, row.n_links) for row in clusters) == (
        brute_force_dedup(rows)
    )
    assert all(row.is_first == (row.doc_id == row.class_id) for row in clusters)


def test_block_pruning_preserves_links_between_overlapping_excerpts(spark, monkeypatch):
    words = [f"w{i}" for i in range(3100)]
    generator = TextGenerator(19)
    excerpts = [" ".join(words[start : start + 104]) for start in range(0, 3000, 10)]
    variants = [
        generator.edited(excerpts[150], generator.randint(1, 2)) for _ in range(40)
    ]
    rows = list(enumerate(excerpts + variants))
    visit_counts = []
    plan_visits = exact_links._visits

    def record_visits(*args):
        visits_df = plan_visits(*args)
        visit_counts.extend(
            row["count"] for row in visits_df.groupBy("set_id").count().collect()
        )
        return visits_df

    monkeypatch.setattr(exact_links, "_visits", record_visits)
    monkeypatch.setattr(
        chosen_path, "count_links", partial(exact_links.count_links, block_sets=8)
    )
    clusters = chosen_path.cluster_near_duplicates(
        documents(spark, rows), JaccardJoinConfig(brute_force=16)
    )
    actual = Counter(
        (row.doc_id, row.class_id, row.n_links) for row in clusters.collect()
    )
    assert actual == brute_force_dedup(rows)
    # Variants fall in dense buckets and are compared with all blocks; excerpts with only a few.
    assert max(visit_counts) >= 35 and sorted(visit_counts)[280] <= 16


def test_links_are_counted_once_across_tiles_and_core(spark):
    generator = TextGenerator(17)
    scratch = ScratchSpace(spark)
    sets = [
        set(generator.sample(range(100), generator.randint(75, 100))) for _ in range(50)
    ]
    copies = [
        9 if len(s) == max(map(len, sets)) else generator.randint(1, 3) for s in sets
    ]
    rows = [(n, 0, copies[n], sorted(shingles)) for n, shingles in enumerate(sets)]
    schema = "set_id long, neighbourhood long, copies long, shingles array<long>"
    result = exact_links.count_links(
        create_local_df(spark, rows, schema), 0.8, scratch, block_sets=6
    )
    links = find_similar_pairs(sets)
    expected = Counter()
    for a, b in links:
        expected.update({a: copies[b], b: copies[a]})
    clusters = components(expected, links)
    assert sorted(result.collect()) == sorted(
        (n, k, min(clusters[n])) for n, k in expected.items()
    )


def test_longer_paths_and_higher_recall_require_more_runs():
    assert (
        JaccardJoinConfig(recall=0.9).runs(9)
        < JaccardJoinConfig().runs(9)
        < JaccardJoinConfig().runs(18)
    )
    assert JaccardJoinConfig(threshold=1.0).runs(9) == 1


def test_empty_input_returns_no_rows(spark):
    assert chosen_path.drop_near_duplicates(documents(spark, [])).count() == 0


def test_job_finds_injected_duplicates(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(small_dir, "documents")
    ]
    actual = queries.chosen_path_join(spark, small_dir).collect()
    assert Counter(map(tuple, actual)) == brute_force_dedup(rows)
