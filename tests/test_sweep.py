"""Tests that the threshold sweep partitions windows into tasks of bounded size."""

import re

from logspike.operators import detectors
from logspike.plans.detectors import threshold_sweep
from tests.builders import to_archive_rows, line, write_tables


def test_sweep_partition_count_scales_with_input_size(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(detectors, "_WINDOWS_PER_TASK", 8)

    def get_partition_counts(line_count: int) -> list[str]:
        archive_rows = to_archive_rows(
            line("10:00:00", cik) for cik in range(line_count)
        )
        threshold_sweep(
            spark, write_tables(tmp_path / str(line_count), log_archive=archive_rows)
        ).explain()
        return re.findall(
            r"hashpartitioning\(cik#\w+, block#\w+, (\d+)", capsys.readouterr().out
        )

    assert (get_partition_counts(1000), get_partition_counts(3000)) == (
        ["500"],
        ["1500"],
    )
