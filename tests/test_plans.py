"""Plan checks: every batch job stays inside the JVM (no Python evaluated per row)."""

import contextlib
import io

import pytest

from paddock.plans import captures, laps, results, timing


def test_board_reduces_before_the_shuffle(spark, sf0001):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        timing.run_timing_board(spark, sf0001).explain("formatted")
    tree = out.getvalue().split("\n\n")[0]
    # a top-rank filter runs on each map task and again after the exchange on race_id
    assert tree.count("WindowGroupLimit") == 2
    assert tree.index("WindowGroupLimit") < tree.index("Exchange") < tree.rindex("WindowGroupLimit")
