import random
from collections import Counter

import pytest

from tests.support import read_data_files, rows_of
from tonewatch.session import create_literal_df
from tonewatch.streaming.batch_folders import BatchFolders, BatchRange
from tonewatch.streaming.keyed_table import UpsertTable

SCHEMA = "key string, value bigint"


@pytest.mark.parametrize("additive", [False, True])
def test_upserts_are_correct_after_each_batch_and_retry(spark, tmp_path, additive):
    table = UpsertTable(spark, str(tmp_path / "table"), SCHEMA, ["key"], additive)
    assert table.read().isEmpty()
    rng, expected, snapshots = random.Random(2), Counter(), []
    for batch_id in range(11):
        keys = rng.sample([None, *"abcdef"], batch_id % 4)
        updates = {key: rng.randrange(1, 100) for key in keys}
        table.merge(spark.createDataFrame(list(updates.items()), SCHEMA), batch_id)
        if batch_id % 3 == 2:
            table.compact()
            assert table.folders.expire() == []
            assert dict(rows_of(table.read(as_of=batch_id - 1))) == expected
            table.merge(spark.createDataFrame(list(updates.items()), SCHEMA), batch_id)
        expected = (
            expected + Counter(updates)
            if additive
            else Counter({**expected, **updates})
        )
        snapshots.append(expected)
        assert dict(rows_of(table.read())) == expected

    retained_folders = sorted(path.name for path in tmp_path.glob("table/batch=*"))
    assert retained_folders == [
        "batch=0_4",
        "batch=10",
        "batch=5_7",
        "batch=8",
        "batch=9",
    ]
    assert dict(rows_of(table.read(as_of=4))) == snapshots[4]
    with pytest.raises(ValueError, match="as of batch 3"):
        table.read(as_of=3)
    existing_key = min(key for key in expected if key)
    lookup_keys_df = spark.createDataFrame(
        [(existing_key,), (existing_key,), ("z",)], ["key"]
    )
    assert rows_of(table.read(matching=lookup_keys_df)) == [
        (existing_key, expected[existing_key])
    ]


def test_merge_does_not_read_or_rewrite_previous_batches(spark, tmp_path, monkeypatch):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], additive=True)
    with monkeypatch.context() as patch:
        patch.delattr(UpsertTable, "_load")
        for batch_id in range(17):
            files_before = read_data_files(tmp_path)
            table.merge(create_literal_df(spark, [("a", 1)], SCHEMA), batch_id)
            assert files_before.items() < read_data_files(tmp_path).items()
    assert rows_of(table.read()) == [("a", 17)]


def test_compaction_bounds_folder_count_and_write_amplification(spark, tmp_path):
    folders, live_ranges, rewritten_batches, num_cycles = (
        BatchFolders(spark, str(tmp_path)),
        [],
        0,
        10_000,
    )
    for cycle in range(num_cycles):
        live_ranges += [
            BatchRange(batch_id, batch_id, False)
            for batch_id in range(60 * cycle, 60 * cycle + 60)
        ]
        to_compact = folders.due(live_ranges)
        live_ranges[-len(to_compact) :] = [
            BatchRange(to_compact[0].first, to_compact[-1].last, True)
        ]
        rewritten_batches += live_ranges[-1].batches
        assert len(live_ranges) <= 14 and folders.due(live_ranges) == []
    assert sum(batch_range.batches for batch_range in live_ranges) == 60 * num_cycles
    assert rewritten_batches < 9 * 60 * num_cycles
