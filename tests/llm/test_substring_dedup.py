"""Tests for substring deduplication against a brute-force comparison of all paragraphs and sliding windows."""

from itertools import accumulate, combinations, groupby, pairwise

from leadgrid.llm.substring_dedup import PassageRule, remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    is_similar,
    label_connected_components,
    generate_text,
    shingle_set,
    split_words,
)


def reference_duplicate_spans(texts, min_words):
    duplicate_positions, first_doc_by_window, paragraphs = (
        [set() for _ in texts],
        {},
        [],
    )
    for doc_id, text in enumerate(texts):
        tokens = split_words(text)
        for i in range(len(tokens) - min_words + 1):
            if (
                first_doc_by_window.setdefault(tuple(tokens[i : i + min_words]), doc_id)
                < doc_id
            ):
                duplicate_positions[doc_id].update(range(i, i + min_words))
        boundaries = accumulate(
            (len(split_words(line)) for line in (text or "").split("\n")), initial=0
        )
        paragraphs += [
            (doc_id, range(a, b), shingle_set(tokens[a:b], 5))
            for a, b in pairwise(boundaries)
            if a < b
        ]
    pairs = combinations(range(len(paragraphs)), 2)
    similar_pairs = (
        (a, b) for a, b in pairs if is_similar(paragraphs[a][2], paragraphs[b][2])
    )
    component_ids = label_connected_components(len(paragraphs), similar_pairs)
    for (doc_id, positions, _), component_id in zip(
        paragraphs, component_ids, strict=True
    ):
        if paragraphs[component_id][0] < doc_id:
            duplicate_positions[doc_id].update(positions)
    return [
        [
            (run[0], run[-1] + 1)
            for run in find_consecutive_runs(doc_positions)
            if len(run) >= min_words
        ]
        for doc_positions in duplicate_positions
    ]


def find_consecutive_runs(positions):
    runs = groupby(enumerate(sorted(positions)), key=lambda entry: entry[1] - entry[0])
    return [[position for _, position in run] for _, run in runs]


def test_removes_duplicate_passages_and_preserves_remaining_text(spark):
    passage = generate_text("passage", 50)
    paragraph = generate_text("paragraph", 90)
    short_passage = generate_text("short", 49)
    unique_text = generate_text("own", 30)
    near_duplicate = " ".join(
        [*paragraph.split()[:45], "changed", *paragraph.split()[46:]]
    )
    cases = [
        (1, f"first {passage} last\n{paragraph}\n{short_passage}", None),
        (1, f"first {passage} last\n{paragraph}\n{short_passage}", None),
        (1, f"same id {passage}", None),
        (None, f"no id {passage}", None),
        (2, f" {unique_text}  {passage}\tafter \n", f" {unique_text} after \n"),
        (2, f" {unique_text}  {passage}\tafter \n", f" {unique_text} after \n"),
        (2, "same id, other text", None),
        (3, f"head\n{near_duplicate}\ntail", "head\ntail"),
        (4, f"x\n{short_passage}\ny", None),
        (5, passage.replace(" ", "\n", 20), ""),
        (6, f"{passage} middle {paragraph}", "middle"),
        (7, f"{generate_text(7, 60)}\n{generate_text(7, 60)}", None),
        *((10 + i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    docs = make_documents_df(
        spark, [text for _, text, _ in cases], [doc_id for doc_id, _, _ in cases]
    )
    rows = remove_repeated_passages(
        docs.withColumnRenamed("score", "n_removed_words")
    ).collect()
    expected = [
        (
            (doc_id, text, 0)
            if expected_text is None
            else (
                doc_id,
                expected_text,
                len(split_words(text)) - len(split_words(expected_text)),
            )
        )
        for doc_id, text, expected_text in cases
    ]
    assert sorted(
        ((row.doc_id, row.text, row.n_removed_words) for row in rows), key=repr
    ) == sorted(expected, key=repr)
    assert all(
        (row.row, row.doc, row.version) == ("row", "doc", "version") for row in rows
    )


def test_dense_clusters_and_overlapping_spans_match_reference_on_large_plans(
    spark, large_plans
):
    source_words = generate_text("source", 400).split()
    texts = [
        *(
            f"{generate_text(seed, 30)}\n{replace_random_words(generate_text('crowd', 70), seed, seed % 4)}\nfooter line"
            for seed in range(330)
        ),
        *(
            f"{generate_text(seed, 9)} {' '.join(source_words[seed % 97 * 3 :][: 10 + seed % 31])} end"
            for seed in range(400, 480)
        ),
    ]
    rule = PassageRule(min_words=20, recall=0.999999, band_samples=128)
    rows = (
        remove_repeated_passages(make_documents_df(spark, texts), rule)
        .orderBy("doc_id")
        .collect()
    )
    expected = reference_duplicate_spans(texts, 20)
    assert [list(map(tuple, row.removed_spans)) for row in rows] == expected
    for row, text, spans in zip(rows, texts, expected, strict=True):
        expected_words = [
            word
            for i, word in enumerate(split_words(text))
            if not any(a <= i < b for a, b in spans)
        ]
        assert split_words(row.text) == expected_words


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []
