"""Tests for task-level memory reuse and group handling around model steps."""

import os
import platform
import subprocess
import sys
from pathlib import Path

import pytest

from sectorloom.models import tasks
from tests.helpers import make_df

FAULTS_OF_REPEATED_FITS = """
import resource
import numpy as np
from sectorloom.models import tasks, tree_math

tasks.keep_scratch_memory()
rng = np.random.default_rng(0)
x, bags = rng.normal(size=(600, 21)), rng.multinomial(600, np.ones(600) / 600, 100)
for _ in range(3):
    before = resource.getrusage(resource.RUSAGE_SELF).ru_minflt
    tree_math.grow(x, x[:, 0], bags, 7, 5, 62, np.arange(100))
print(resource.getrusage(resource.RUSAGE_SELF).ru_minflt - before)
"""


def test_tree_fitting_reuses_memory_without_malloc_env_vars():
    clean_env = {
        name: value
        for name, value in os.environ.items()
        if not name.startswith("MALLOC_")
    }
    command = [sys.executable, "-c", FAULTS_OF_REPEATED_FITS]
    n_faults = int(
        subprocess.check_output(command, env=clean_env, cwd=Path(__file__).parents[1])
    )
    assert n_faults < 2000 or platform.libc_ver()[0] != "glibc"


@pytest.mark.parametrize("rows_per_batch", [1, 3, 1000])
def test_map_group_iterator_passes_complete_sorted_groups(
    spark, setting, rows_per_batch
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    groups = {
        ("a", 1): [*range(8)],
        ("a", None): [5],
        (None, 1): [None, None, 2, 2],
        ("b", 1): [0],
    }
    rows = [(*key, n) for key, numbers in groups.items() for n in numbers]
    df = make_df(spark, rows[::-1], "name string, part int, n int").repartition(
        2, "name", "part"
    )

    def emit_groups_in_reverse(group_iter):
        for key, table in reversed(list(group_iter)):
            yield key, tasks.to_single_row(numbers=table["n"].to_pylist())

    result_schema = tasks.build_result_schema(df, [], "numbers array<int>")
    result_rows = tasks.map_group_iterator(
        df, ["name", "part"], "n", emit_groups_in_reverse, result_schema
    ).collect()
    assert len(result_rows) == len(groups)
    assert {row[:2]: row.numbers for row in result_rows} == groups
