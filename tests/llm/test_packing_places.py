import tracemalloc

from offerloom.llm import packing


def test_placements_are_batched_with_bounded_memory():
    n_placements = packing.PLACEMENTS_PER_BATCH + 2
    tracemalloc.start()
    first_batch, last_batch = packing._batch_placements(
        (n, n % 7, n << 20) for n in range(n_placements)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 64 * n_placements
    assert first_batch["number"].to_pylist() + last_batch["number"].to_pylist() == list(
        range(n_placements)
    )
    assert first_batch.slice(9_000, 1).to_pylist() == [
        {"number": 9_000, "lane": 5, "position": 9_000 << 20}
    ]
