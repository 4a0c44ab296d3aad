"""Reconcile each roll's consecutive balances with the cuts and waste logged between them.

All lengths are whole inches, so a gap of 0 is exact.
"""

from pyspark.sql import DataFrame

from millrace.functions.dates import seconds_to_timestamp
from millrace.operators.aggregates import summarize, total, totals
from millrace.operators.columns import derive, project
from millrace.operators.timeline import Timeline, with_previous
from millrace.plans.shopfloor.events import get_deduplicated_events


def pair_consecutive_balances(log: DataFrame) -> DataFrame:
    """Return one row per pair of consecutive balances of a roll, as ``earlier`` and ``later``.

    A roll's history includes its balances, its waste and the cuts that list it as their parent.
    ``gap`` is the length lost between the two balances that ``cut`` and ``waste`` do not explain.
    """
    roll_history = derive(log, roll="IF(code = 'CUT', parent_roll, roll)")
    roll_history = roll_history.where("code IN ('CBL', 'CUT', 'WASTE') AND roll <> ''")
    events = get_deduplicated_events(
        roll_history, "roll", "code", "machine", "user_code"
    )
    balance_expr = "IF(code = 'CBL', struct(second, event_id, inches), NULL)"
    events = with_previous(events, Timeline(["roll"]), balance_expr, "earlier")
    balance_pairs = summarize(
        events.where("earlier IS NOT NULL"),
        ["roll", "earlier"],
        cut=total("inches", where="code = 'CUT'"),
        waste=total("inches", where="code = 'WASTE'"),
        later="max(IF(code = 'CBL', struct(second, event_id, inches, machine, user_code), NULL))",
    )
    complete_pairs = balance_pairs.where("later IS NOT NULL")
    return derive(complete_pairs, gap="earlier.inches - later.inches - cut - waste")


def audit_by_roll(balance_pairs: DataFrame) -> DataFrame:
    """Reconcile each roll with at least two balances: opening - cut - waste - lost + gained = closing."""
    return summarize(
        balance_pairs,
        ["roll"],
        balances="count(*) + 1",
        opening="min(earlier).inches",
        closing="max(later).inches",
        **totals("cut", "waste"),
        lost=total("gap", where="gap > 0"),
        gained=total("-gap", where="gap < 0"),
        mismatches="count_if(gap <> 0)",
    )


def find_unexplained_gaps(balance_pairs: DataFrame) -> DataFrame:
    """Return each nonzero gap with the time, machine and operator of the later balance scan."""
    return project(
        balance_pairs.where("gap <> 0").select("*", "later.*"),
        "roll",
        "event_id",
        event_time=seconds_to_timestamp("second"),
        machine="machine",
        user_code="user_code",
        expected="inches + gap",
        scanned="inches",
        gap="gap",
    )
