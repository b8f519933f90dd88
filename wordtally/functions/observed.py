"""Reading ``Observation`` metrics safely.

Adaptive execution replaces a plan branch whose shuffle turned out empty by
an empty relation, and every observation inside that branch then never
reports, even one below the shuffle.  ``reported`` tells that case apart so
a caller can recount; ``observed`` fills in defaults for metrics that are
zero when their branch is empty.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import Observation


def reported(obs: Observation) -> dict | None:
    """The observation's metrics, or None when Spark pruned the observed branch."""
    try:
        got = dict(obs.get)
    except Py4JJavaError as error:  # Spark asserts that the metrics it converts are there
        if "java.lang.AssertionError" not in str(error):
            raise
        return None
    return got or None


def observed(obs: Observation, **defaults) -> dict:
    """The observation's metrics over ``defaults``; the defaults alone if nothing was reported."""
    got = reported(obs) or {}
    return {**defaults, **{k: v for k, v in got.items() if v is not None}}
