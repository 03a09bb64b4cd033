"""Single-criterion filters and the combined session filter.

Criteria are folded into the plan as literals; unset criteria are left out
entirely, so the optimizer sees only the tests that matter.  Tests on user
attributes are pushed by Catalyst below the session/user join into the user
scan; keyword and category tests stay above the session aggregate, because
they judge whole sessions, never single actions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from sessionlens.functions.criteria import Criteria


def _list(values: str | list[str] | tuple[str, ...] | None) -> tuple[str, ...] | None:
    """A criterion list from comma-joined text or a sequence; empty means unset."""
    if values is None:
        return None
    if isinstance(values, str):
        if values == "":
            return None
        return tuple(values.split(","))
    return tuple(values) or None


def filter_age_range(users: DataFrame, lo: int | None, hi: int | None) -> DataFrame:
    """Rows with ``lo <= age <= hi``; with either bound unset every row passes."""
    return users.where(Criteria(start_age=lo, end_age=hi).predicate())


def filter_in_list(users: DataFrame, column: str, values: str | list[str] | None) -> DataFrame:
    """Rows whose ``professional`` or ``city`` equals an element of ``values`` exactly."""
    if column not in ("professional", "city"):
        raise ValueError("column must be professional or city")
    key = "professionals" if column == "professional" else "cities"
    return users.where(Criteria(**{key: _list(values)}).predicate())


def filter_equal(users: DataFrame, sex: str | None) -> DataFrame:
    """Rows whose ``sex`` equals the text exactly (no split, trim or case folding)."""
    return users.where(Criteria(sex=sex or None).predicate())


def filter_any_overlap(
    sessions: DataFrame,
    key_words: str | list[str] | None = None,
    category_ids: str | list[str] | None = None,
) -> DataFrame:
    """Sessions sharing a keyword with ``key_words`` and a category with ``category_ids``.

    Categories are compared as decimal text, so ``07`` never matches 7.
    """
    return sessions.where(Criteria(key_words=_list(key_words), category_ids=_list(category_ids)).predicate())


def filter_sessions(profiles: DataFrame, criteria: Criteria) -> DataFrame:
    """Profiles that meet every set criterion of a task (the date range excepted,
    which applies to the actions before they are summarised)."""
    return profiles.where(criteria.predicate())
