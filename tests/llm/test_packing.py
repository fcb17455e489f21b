from collections import Counter

import numpy as np

from orderlake.llm.packing import BatchConfig, optimal_bounds, pack
from orderlake.llm.tokenizer import RankFile, Tokenizer
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def test_batches_are_full_and_contain_each_token_once(spark):
    rows = [(n, generate_text(n, n % 45), "web") for n in range(400)] + [
        (7, "hot", "web")
    ] * 300
    rows += make_edge_case_rows()
    config = BatchConfig(
        max_length=128, token_budget=1000, buckets=4, batches_per_lane=3
    )
    batches = sorted(
        pack(with_conflicting_columns(documents(spark, rows)), config).collect()
    )

    tokenizer = Tokenizer(RankFile.read())
    expected = Counter()
    actual = Counter()
    for doc_id, text, _ in rows:
        ids = (*tokenizer.encoding.encode_ordinary(text or ""), tokenizer.end_of_text)
        expected.update(
            (doc_id, start, ids[start : start + 128])
            for start in range(0, len(ids), 128)
        )
    for batch in batches:
        ids = [
            tuple(np.frombuffer(buffer, tokenizer.id_type).tolist())
            for buffer in batch.tokens
        ]
        assert batch.lengths == list(map(len, ids))
        actual.update(zip(batch.doc_ids, batch.starts, ids))
    assert actual == expected

    bounds = optimal_bounds(Counter(len(ids) for *_, ids in expected.elements()), 4)
    last_id_by_bucket = {batch.bucket: batch.batch_id for batch in batches}
    assert [batch.batch_id for batch in batches] == list(range(len(batches)))
    for batch in batches:
        lower, upper = [0, *bounds][batch.bucket], bounds[batch.bucket]
        assert batch.padded_length == upper and all(
            lower < n <= upper for n in batch.lengths
        )
        assert batch.n_tokens + batch.n_padding == batch.n_sequences * upper <= 1000
        assert (
            batch.n_sequences == 1000 // upper
            or batch.batch_id == last_id_by_bucket[batch.bucket]
        )


def test_empty_input_produces_no_batches(spark):
    assert pack(documents(spark, [])).collect() == []
