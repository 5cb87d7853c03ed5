"""Small parts of Arrow batches hold all rows and little memory."""

import pyarrow as pa

from quarry.llm.batches import TEXT_AT_ONCE, slices


def test_parts_do_not_keep_their_batch():
    def batches():
        for start in (0, 300):
            yield pa.RecordBatch.from_pydict({"id": list(range(start, start + 300)), "text": ["x" * 100_000] * 300})

    before, ids = pa.total_allocated_bytes(), []
    for part in slices(batches(), 1):
        ids += part.column(0).to_pylist()
    assert ids == list(range(600))
    assert pa.total_allocated_bytes() - before < 3 * TEXT_AT_ONCE
