"""What runs inside tasks, against the plainest possible versions."""

import bisect
import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm import packets
from orderlake.llm.anchors import iter_anchored_runs
from orderlake.llm.arrays import rebatch_by_size, flatten_bytes
from orderlake.llm.elias_fano import EliasFano, compress
from orderlake.llm.induced_sorting import permuted_lcp_array, suffix_array
from orderlake.llm.packing import optimal_bounds
from orderlake.llm.tokenizer import RankFile, Tokenizer

no_deadline = settings(deadline=None)
repetitive_bytes = st.lists(
    st.sampled_from([b"a", b"b", b"ab" * 9, b"\0", b"\xff"])
).map(b"".join)


@no_deadline
@given(st.binary(max_size=200) | repetitive_bytes)
def test_suffixes_and_common_prefixes_equal_a_plain_sort(text):
    data = np.frombuffer(text, np.uint8)
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    suffixes = suffix_array(data)
    assert suffixes.tolist() == expected
    neighbours = zip([len(text), *expected], expected)
    shared = [len(os.path.commonprefix([text[a:], text[b:]])) for a, b in neighbours]
    assert permuted_lcp_array(data, suffixes)[suffixes].tolist() == shared


def test_a_fibonacci_word_is_sorted_through_many_levels_of_recursion():
    shorter, text = b"a", b"ab"
    while len(text) < 5000:
        shorter, text = text, text + shorter
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert suffix_array(np.frombuffer(text, np.uint8)).tolist() == expected


@pytest.mark.parametrize(
    "window, anchor", [(1, 1), (12, 3), (12, 11), (12, 12), (200, 64)]
)
def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor(window, anchor):
    draw = random.Random(window)
    texts = [
        bytes(draw.choices(b"ab", k=size)) for size in (0, 5, 40_000, 12, 0, 300, 11)
    ]
    texts += [texts[2][100:900], b"a" * 500]
    covered, anchors = [], {}
    for found in iter_anchored_runs(*flatten_bytes(pa.array(texts)), window, anchor):
        for row, first, count, digest in zip(*(column.tolist() for column in found)):
            for start in range(first, first + count):
                covered.append((row, start))
                assert (
                    anchors.setdefault(texts[row][start : start + window], digest)
                    == digest
                )
    everywhere = [
        (row, at) for row, t in enumerate(texts) for at in range(len(t) - window + 1)
    ]
    assert sorted(covered) == everywhere


@no_deadline
@given(st.lists(st.integers(0, 40) | st.integers(0, 2**62), max_size=300))
def test_elias_fano_gives_back_its_values_and_their_successors(values):
    values.sort()
    sequence = EliasFano(compress(np.array(values, np.int64)))
    assert sequence[np.arange(len(values))].tolist() == values
    targets = [0, *(max(value + step, 0) for value in values for step in (-1, 0, 1))]
    places, equal = sequence.successor(np.array(targets))
    assert places.tolist() == [bisect.bisect_left(values, target) for target in targets]
    assert equal.tolist() == [target in values for target in targets]


def test_elias_fano_is_compact():
    values = np.cumsum(np.random.default_rng(0).integers(0, 500, 100_000))
    assert 8 * len(compress(values)) / len(values) < np.log2(250) + 6


@no_deadline
@given(st.lists(st.integers(0, 300) | st.integers(0, 2**63 - 1)))
def test_numbers_survive_encoding(numbers):
    assert (
        packets.decode(packets.encode(np.array(numbers, np.int64))[0]).tolist()
        == numbers
    )


def test_answers_come_back_in_the_order_of_their_questions():
    numbers = np.random.default_rng(0).integers(0, 1 << 40, 100_000)
    route = packets.Route(pa.table({"block": [7]}), numbers, 300)
    sent = pa.table(route.send([numbers, numbers // 3]))
    sent = sent.take(np.random.default_rng(1).permutation(sent.num_rows))
    whole, third = packets.decode_fields(sent, 2)
    (answers,) = route.receive(packets.build_responses(sent, [whole - third]), 1)
    assert (answers == numbers - numbers // 3).all()


def test_blocks_keep_all_rows_in_order_and_end_at_their_size():
    texts = ["x" * size for size in (0, 900, 5000, 0, 0, 30, 400, 400, 400)]
    batches = pa.table({"text": texts}).to_batches(max_chunksize=2)
    blocks = [
        block["text"].to_pylist() for block in rebatch_by_size(batches, "text", 1000)
    ]
    assert sum(blocks, []) == texts
    assert all(sum(map(len, block[:-1])) < 1000 for block in blocks)


@no_deadline
@given(
    st.dictionaries(st.integers(1, 50), st.integers(1, 1000), max_size=8),
    st.integers(1, 5),
)
def test_no_choice_of_bounds_pads_less(histogram, buckets):
    def padded(bounds):
        return sum(
            n * min(b for b in bounds if b >= length) for length, n in histogram.items()
        )

    lengths = sorted(histogram)
    bounds = optimal_bounds(histogram, buckets)
    inner = (
        c for size in range(buckets) for c in itertools.combinations(lengths[:-1], size)
    )
    assert len(bounds) <= buckets
    assert padded(bounds) == min(padded([*choice, *lengths[-1:]]) for choice in inner)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer(RankFile.read())


edge_case_texts = st.lists(
    st.sampled_from([*" \n\t'sa1.é 中", " the", "<|endoftext|>"])
)


@no_deadline
@given(st.lists(edge_case_texts.map("".join) | st.text(), min_size=1, max_size=5))
def test_encoding_by_chunks_equals_encoding_each_text(tokenizer, texts):
    ids, counts = tokenizer.encode(pa.array(texts))
    expected = [
        [*tokenizer.encoding.encode_ordinary(t), tokenizer.end_of_text] for t in texts
    ]
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_endless_words_and_gaps_survive_the_round_trip(tokenizer):
    text = "a " + "x" * 1_100_000 + " b" + " " * 1_100_000 + "中" * 5000 + " c"
    ids, _ = tokenizer.encode(pa.array([text]))
    assert tokenizer.encoding.decode(ids[:-1].tolist()) == text


def test_suffixes_are_ordered_when_substring_names_exceed_sixteen_bits():
    noise = random.Random(0).randbytes(300_000)
    text = noise + noise[1000:1040]
    expected = sorted(range(len(text)), key=lambda start: text[start : start + 64])
    assert suffix_array(np.frombuffer(text, np.uint8)).tolist() == expected
