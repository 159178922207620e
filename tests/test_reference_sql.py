"""Every query that has reference SQL matches it, on the sf0.01 tables and on
the small table copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from loanbook.jobs import exports, history, models, portfolio, quality, recon, scorecard
from tests.compare import assert_same_rows

MODULES = [portfolio, scorecard, recon, exports, quality, models, history]
#: Queries whose result depends on a key being unique on each side; on the
#: table copy with repeated keys they refuse to run, which is tested separately.
NEEDS_UNIQUE_KEYS = {"diff_rows", "diff_cells"}


def _cases():
    for mod in MODULES:
        for const in sorted(dir(mod)):
            if const.endswith("_SQL") and not const.startswith("_"):
                name = const[:-4].lower()
                if hasattr(mod, name) and const in vars(mod) and getattr(mod, name).__module__ == mod.__name__:
                    yield pytest.param(mod, name, const, id=name)


CASES = list(_cases())


@pytest.mark.parametrize("mod,name,const", CASES)
def test_matches_reference_sql(spark, sf001, mod, name, const):
    assert_same_rows(getattr(mod, name)(spark, sf001), sf001, getattr(mod, const), subset=True)


@pytest.mark.parametrize("mod,name,const", [c for c in CASES if c.values[1] not in NEEDS_UNIQUE_KEYS])
def test_matches_reference_sql_on_odd_rows(spark, mod, name, const):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_rows(getattr(mod, name)(spark, folder), folder, getattr(mod, const), subset=True)


def test_diff_refuses_repeated_keys(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    with pytest.raises(ValueError, match="more than one distinct row"):
        exports.diff_rows(spark, folder)
