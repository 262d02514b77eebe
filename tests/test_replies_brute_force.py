"""Reply recovery and offer conforming agree with a plain-Python statement of
the rules, over every logged reply of the run."""

import pytest

from parley.plans import queries as Q
from tests import brute_force
from tests.compare import _norm, diff, spark_rows
from collections import Counter

NAMES = [
    "select_final_reply", "flag_no_data", "extract_fenced_json", "extract_bracket_json", "parse_reply",
    "classify_outcome", "explode_records", "conform_records", "pricing_mart_from_replies", "mart_rejects",
    "dialog_outcomes", "attach_dialog_id", "parse_commission", "canonicalize_names", "normalize_fx_cost",
    "default_optionals", "require_core_fields", "exclude_offers", "unknown_names", "count_offers",
    "outcome_counts", "rejects_by_reason",
]

_cache = {}


def expected(tables_dir):
    if tables_dir not in _cache:
        _cache[tables_dir] = brute_force.run(tables_dir)
    return _cache[tables_dir]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_agrees_with_brute_force(spark, name, scale, sf001):
    tables_dir = sf001.replace("sf0.01", scale)
    want = Counter(tuple(_norm(v) for v in r) for r in expected(tables_dir)[name])
    got = spark_rows(getattr(Q, name)(spark, tables_dir))
    assert got == want, diff(got, want)
