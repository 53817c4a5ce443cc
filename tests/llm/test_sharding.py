"""Even shards on a ring; ids and texts are made up."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest

from railsight.llm.sharding import capacities, deal_clockwise, document_shards, ring_points, shard_rows

SCHEMA = "doc_id bigint, text string, slot string"


def one_by_one(cells: list[int], shards: int, slack: float) -> Counter:
    """Rows of each (cell, shard) when every row walks the ring by itself, the nearest to a node first."""
    nodes, room = ring_points(shards), capacities(len(cells), shards, slack)
    waiting = []
    for cell in sorted(cells):
        home = next((k for k, node in enumerate(nodes) if node[0] >= cell), 0)
        waiting.append((cell, home))
    placed: Counter = Counter()
    for hop in range(len(nodes)):
        still = []
        for cell, home in sorted(waiting, key=lambda w: (w[1], w[0])):
            shard = nodes[(home + hop) % len(nodes)][1]
            if room[shard]:
                room[shard] -= 1
                placed[cell, shard] += 1
            else:
                still.append((cell, home))
        waiting = still
    return placed


@pytest.mark.parametrize("slack", [0.0, 0.25])
def test_pieces_match_rows_that_walk_by_themselves(slack):
    cells = [(k * k * 37) % 5000 for k in range(400)] + [77] * 200
    pieces = deal_clockwise(dict(Counter(cells)), ring_points(5), capacities(len(cells), 5, slack))
    found: Counter = Counter()
    for cell, shard, _, rows, _ in pieces:
        found[cell, shard] += rows
    assert found == one_by_one(cells, 5, slack)


def test_every_row_has_one_slot_of_an_even_shard(table):
    rows = [(k, f"text {k}", "old") for k in range(500)] + [(None, f"t{k % 9}", "old") for k in range(50)] + [(7, "", "old")] * 40 + [(8, None, "old")]
    found = shard_rows(table(rows, SCHEMA), 6, other="text").collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter(r[:2] for r in rows)
    sizes = Counter(r.shard for r in found)
    assert sorted(sizes) == list(range(6)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(size))
    assert shard_rows(table(rows, SCHEMA).limit(0), 6).count() == 0
    assert len({r.shard for r in shard_rows(table(rows[:2], SCHEMA), 6).collect()}) == 2


def test_a_new_shard_moves_few_rows(table):
    df = table([(k, "", "") for k in range(3000)], SCHEMA)
    before, after = ({r.doc_id: r.shard for r in shard_rows(df, n, slack=0.3).collect()} for n in (9, 10))
    assert max(Counter(after.values()).values()) <= 390
    assert sum(before[k] != after[k] for k in before) < 0.25 * len(before)  # by chance 0.9 would move


def test_sizes_and_checksums_of_documents(spark, tmp_path):
    spark.createDataFrame([(1, "é"), (2, None), (3, "")], "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = document_shards(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r.size, r.text_crc32, r.law, r.grown_shard) for r in rows] == [(3, zlib.crc32("é".encode()), "rows", None), (1, 0, "rows", None), (1, 0, "rows", None)]
