import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from loanflow.llm import holder_search
from loanflow.llm.chaining import GAP_COST, Match, compute_chain_scores, edit_distance
from loanflow.llm.passages import remove_repeated_passages, find_repeated_passages
from loanflow.llm.words import NON_SPACE, Words
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    apply_random_edits,
    words,
)

MATCHES = st.builds(Match, st.integers(0, 200), st.integers(0, 200), st.integers(4, 30))


@settings(deadline=None, database=None)
@given(st.text("abc", max_size=80), st.text("abc", max_size=80))
def test_edit_distance_matches_wagner_fischer(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    assert edit_distance(left, right) == row[-1]


@settings(deadline=None, database=None)
@given(st.lists(MATCHES, max_size=25).map(sorted))
def test_fenwick_chaining_matches_brute_force(matches):
    expected = []
    for match in matches:
        gains = [
            score
            - GAP_COST * (match.start - prev.end + match.source_start - prev.source_end)
            for score, prev in zip(expected, matches)
            if prev.end - 3 <= match.start and prev.source_end - 3 <= match.source_start
        ]
        expected.append(match.length + max([0, *gains]))
    assert compute_chain_scores(matches, slack=3)[0] == approx(expected)


def test_passages_are_valid_and_cover_all_exact_duplicates(spark):
    rng = random.Random(4)
    pool = [words(rng, length) for length in (30, 49, 50, 51, 80, 200)] + [
        ["la", "di"] * 40
    ]
    shadowed = words(rng, 60)
    # Every seed of the shadowed passage first occurs in one of these fragments.
    texts = [shadowed[:40] + words(rng, 30), words(rng, 30) + shadowed[20:]]
    for _ in range(60):
        text = []
        for passage in rng.sample([*pool, shadowed], 2):
            text += words(rng, rng.randint(0, 90)) + apply_random_edits(
                rng, passage, rng.choice([0, 0, 3])
            )
        texts.append(text)
    passages = find_repeated_passages(
        make_documents(spark, enumerate(map(" ".join, texts)))
    ).collect()

    covered = set()
    for doc_id, start, end, source_id, source_start, source_end, edits in passages:
        assert source_id < doc_id and 50 <= end - start and end <= len(texts[doc_id])
        duplicate = texts[doc_id][start:end]
        source = texts[source_id][source_start:source_end]
        assert edit_distance(duplicate, source) <= edits <= 0.2 * len(duplicate)
        covered.update((doc_id, pos) for pos in range(start, end))
    first_doc_by_window, repeated = {}, set()
    for doc_id, text in enumerate(texts):
        for start in range(len(text) - 49):
            if (
                first_doc_by_window.setdefault(tuple(text[start : start + 50]), doc_id)
                < doc_id
            ):
                repeated.update((doc_id, pos) for pos in range(start, start + 50))
    assert len(repeated) > 3000 and repeated <= covered


def test_removes_near_duplicates_and_preserves_edge_case_rows(spark):
    rng = random.Random(5)
    first = words(rng, 120)
    second = words(rng, 70)
    unique_text = " ".join(words(rng, 30))
    near_duplicate = [
        *first[:25],
        "changed",
        *first[26:55],
        "added",
        *first[55:90],
        *first[91:],
    ]
    extra_rows = [
        (10, " ".join(first + second)),
        (
            11,
            f"Über alles,\n{' '.join(near_duplicate).upper()}\n{unique_text}  {' '.join(second)}",
        ),
        (12, f"{LONG_TEXT} the end"),
    ]
    rows = remove_repeated_passages(
        make_documents(spark, EDGE_CASE_ROWS + extra_rows)
    ).collect()
    changed = {row.doc_id: row for row in rows if row.n_removed_words}
    assert {doc_id: (row.text, row.source_ids) for doc_id, row in changed.items()} == {
        11: (f"Über alles,\n{unique_text}  ", [10]),
        12: ("the end", [6]),
    }
    assert changed[11].removed_spans == [[2, 122], [152, 222]]
    unchanged = [(row.doc_id, row.text) for row in rows if not row.n_removed_words]
    assert len(unchanged) == len(EDGE_CASE_ROWS) and set(unchanged) == {
        *EDGE_CASE_ROWS,
        extra_rows[0],
    }


def test_finds_near_duplicate_after_many_partial_matches(spark, monkeypatch):
    monkeypatch.setattr(holder_search, "BLOCK_HOLDERS", 8)
    rng = random.Random(6)
    passage = words(rng, 60)
    excerpts = [passage[:40], passage[20:], passage[5:54]] * 15
    texts = [words(rng, 20) + excerpt + words(rng, 20) for excerpt in excerpts]
    texts += [passage, [*passage[:30], "changed", *passage[31:]]]
    passages = find_repeated_passages(
        make_documents(spark, enumerate(map(" ".join, texts)))
    )
    assert passages.collect() == [(46, 0, 60, 45, 0, 60, 1)]


def test_search_continues_past_hash_collisions(spark):
    rng = random.Random(7)
    vocab = sorted(set(words(rng, 5000)))
    codes = (Words([" ".join(vocab).encode()], NON_SPACE).hashes % 255).tolist()
    word_by_code = dict(zip(codes, vocab))
    # Pick different words whose one-byte hash codes collide with those of the passage.
    passage = vocab[:60]
    colliding_words = [word_by_code[code] for code in codes[:60]]
    texts = [
        passage[:40] + colliding_words[40:],
        colliding_words[:20] + passage[20:],
    ] * 3
    texts += [passage, [*passage[:30], "changed", *passage[31:]]]
    passages = find_repeated_passages(
        make_documents(spark, enumerate(map(" ".join, texts)))
    )
    assert passages.filter("doc_id > 5").collect() == [(7, 0, 60, 6, 0, 60, 1)]


def test_finds_all_heavily_edited_duplicates_found_by_brute_force(spark):
    rng, pairs = random.Random(8), []
    for length, edits in [(50, 10), (60, 6), (60, 9), (60, 12), (100, 15)] * 12:
        original = words(rng, length)
        edit_positions = rng.sample(range(length), edits)
        substituted = [
            word + "x" * (pos in edit_positions) for pos, word in enumerate(original)
        ]
        other = words(rng, length)
        pairs += [
            (original, substituted),
            (other, apply_random_edits(rng, other, edits)),
        ]
    # Boundary case: the maximum allowed edits, with no run of five unchanged words.
    original, edit_positions = words(rng, 50), (3, 8, 13, 18, 23, 28, 33, 38, 42, 46)
    pairs.append(
        (
            original,
            [word + "x" * (n in edit_positions) for n, word in enumerate(original)],
        )
    )
    texts = [words(rng, rng.randint(0, 7)) + text for pair in pairs for text in pair]
    passages = find_repeated_passages(
        make_documents(spark, enumerate(map(" ".join, texts)))
    ).collect()

    covered = set()
    for doc_id, start, end, source_id, source_start, source_end, edits in passages:
        duplicate, source = (
            texts[doc_id][start:end],
            texts[source_id][source_start:source_end],
        )
        assert source_id == doc_id - 1 and len(duplicate) == end - start >= 50
        assert edit_distance(duplicate, source) <= edits <= len(duplicate) // 5
        covered.update((doc_id, pos) for pos in range(start, end))
    repeated = set()
    for doc_id in range(1, len(texts), 2):
        text, source = texts[doc_id], texts[doc_id - 1]
        for start in range(len(text) - 49):
            window = text[start : start + 50]
            starts = [n for n in range(len(source)) if source[n : n + 3] == window[:3]]
            ends = [
                n + 3 for n in range(len(source)) if source[n : n + 3] == window[-3:]
            ]
            if any(
                edit_distance(window, source[a:b]) <= 10 for a in starts for b in ends
            ):
                repeated.add((doc_id, start))
    assert (len(texts) - 1, len(texts[-1]) - 50) in repeated and len(repeated) > 500
    assert (
        not {(doc_id, start + n) for doc_id, start in repeated for n in range(50)}
        - covered
    )


def test_removal_handles_empty_input(spark):
    assert remove_repeated_passages(make_documents(spark, [])).isEmpty()
