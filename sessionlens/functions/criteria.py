"""Report criteria: decoding a task's JSON and testing session profiles.

A task's ``task_param`` is a JSON object whose values are arrays of strings.
Only element 0 of each array is read; an absent key, a value that is not an
array, an empty array or an empty element 0 means the criterion is unset.  A
list criterion is a comma-joined text inside element 0, so ``["a,b"]`` means
a or b, while ``["a","b"]`` means a alone.  Keys are case-sensitive.

Semantics of the tests, shared by the literal form (one task, folded into the
plan as constants) and the column form (many tasks joined to the profiles):

* age between start and end, inclusive, tested only when both are set;
* professional in professionals, city in cities, sex equal to sex;
* search keywords share an element with key words, clicked category ids
  written as decimal text share an element with category ids (text
  comparison, so ``07`` never matches 7);
* an unset criterion passes every row, a set criterion fails a NULL value.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON key of each criterion, in output order.
PARAM_KEYS = {
    "start_date": "startDate",
    "end_date": "endDate",
    "start_age": "startAge",
    "end_age": "endAge",
    "professionals": "professionals",
    "cities": "cities",
    "sex": "sex",
    "key_words": "keyWords",
    "category_ids": "categoryIds",
}

TEXT_CRITERIA = ("start_date", "end_date", "sex")
AGE_CRITERIA = ("start_age", "end_age")
LIST_CRITERIA = ("professionals", "cities", "key_words", "category_ids")

_INTEGER_TEXT = r"^-?[0-9]+$"


def json_is_object(param: Column) -> Column:
    """True when the whole text is one JSON object, with nothing after it."""
    alone = F.json_array_length(F.concat(F.lit("["), param, F.lit(",0]"))) == 2
    return F.coalesce(F.json_object_keys(param).isNotNull() & alone, F.lit(False))


def first_element(param: Column, key: str) -> Column:
    """Element 0 of the array under ``key``, NULL when unset or empty."""
    values = F.try_variant_get(F.try_parse_json(param), f"$.{key}", "array<string>")
    return F.nullif(F.get(values, 0), F.lit(""))


def integer_or_null(text: Column) -> Column:
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("int"))


def decoded_criteria(param: Column) -> dict[str, Column]:
    """Typed criterion columns decoded from ``param`` (NULL when not JSON)."""
    ok = json_is_object(param)
    out: dict[str, Column] = {}
    for name, key in PARAM_KEYS.items():
        element = first_element(param, key)
        if name in AGE_CRITERIA:
            value = integer_or_null(element)
        elif name in LIST_CRITERIA:
            value = F.split(element, ",")
        else:
            value = element
        out[name] = F.when(ok, value)
    return out


def invalid_reason(param: Column) -> Column:
    """Why a task cannot drive a report, or NULL when it can."""
    ok = json_is_object(param)
    bad_age = F.lit(False)
    for name in AGE_CRITERIA:
        element = first_element(param, PARAM_KEYS[name])
        bad_age = bad_age | (element.isNotNull() & integer_or_null(element).isNull())
    return (
        F.when(param.isNull(), F.lit("missing_param"))
        .when(~ok, F.lit("unparseable_param"))
        .when(first_element(param, PARAM_KEYS["start_date"]).isNull(), F.lit("missing_start_date"))
        .when(bad_age, F.lit("bad_age"))
    )


@dataclass(frozen=True)
class Criteria:
    """The criteria of one report task; ``None`` means unset."""

    start_date: str | None = None
    end_date: str | None = None
    start_age: int | None = None
    end_age: int | None = None
    professionals: tuple[str, ...] | None = None
    cities: tuple[str, ...] | None = None
    sex: str | None = None
    key_words: tuple[str, ...] | None = None
    category_ids: tuple[str, ...] | None = None

    @classmethod
    def from_row(cls, row) -> "Criteria":
        """Build from a decoded task row (see ``task_params``)."""

        def as_tuple(v):
            return None if v is None else tuple(v)

        return cls(
            start_date=row["start_date"],
            end_date=row["end_date"],
            start_age=row["start_age"],
            end_age=row["end_age"],
            professionals=as_tuple(row["professionals"]),
            cities=as_tuple(row["cities"]),
            sex=row["sex"],
            key_words=as_tuple(row["key_words"]),
            category_ids=as_tuple(row["category_ids"]),
        )

    def user_predicates(self) -> list[Column]:
        """Tests on user attributes; Catalyst pushes them into the user scan."""
        tests = []
        if self.start_age is not None and self.end_age is not None:
            tests.append(F.col("age").between(self.start_age, self.end_age))
        if self.professionals:
            tests.append(F.col("professional").isin(list(self.professionals)))
        if self.cities:
            tests.append(F.col("city").isin(list(self.cities)))
        if self.sex:
            tests.append(F.col("sex") == F.lit(self.sex))
        return tests

    def session_predicates(self) -> list[Column]:
        """Tests on whole-session lists; they apply after the session summary."""
        tests = []
        if self.key_words:
            tests.append(
                F.arrays_overlap(
                    F.col("search_keywords"),
                    F.array(*[F.lit(k) for k in self.key_words]),
                )
            )
        if self.category_ids:
            tests.append(
                F.arrays_overlap(
                    F.col("click_category_ids").cast("array<string>"),
                    F.array(*[F.lit(c) for c in self.category_ids]),
                )
            )
        return tests

    def predicate(self) -> Column:
        tests = self.user_predicates() + self.session_predicates()
        out = F.lit(True)
        for t in tests:
            out = out & t
        return out


def _overlap_or_unset(values: Column, wanted: Column) -> Column:
    return wanted.isNull() | F.coalesce(F.arrays_overlap(values, wanted), F.lit(False))


def criteria_columns_predicate(prefix: str = "") -> Column:
    """The same tests as :class:`Criteria`, reading criteria from columns.

    Used when many tasks are evaluated at once: the decoded criteria of each
    task are joined to the profiles as columns named ``<prefix><criterion>``.
    """

    def c(name: str) -> Column:
        return F.col(prefix + name)

    both_ages = c("start_age").isNotNull() & c("end_age").isNotNull()
    age_ok = ~both_ages | F.coalesce(F.col("age").between(c("start_age"), c("end_age")), F.lit(False))
    prof_ok = c("professionals").isNull() | F.coalesce(
        F.array_contains(c("professionals"), F.col("professional")), F.lit(False)
    )
    city_ok = c("cities").isNull() | F.coalesce(F.array_contains(c("cities"), F.col("city")), F.lit(False))
    sex_ok = c("sex").isNull() | F.coalesce(F.col("sex") == c("sex"), F.lit(False))
    kw_ok = _overlap_or_unset(F.col("search_keywords"), c("key_words"))
    cat_ok = _overlap_or_unset(F.col("click_category_ids").cast("array<string>"), c("category_ids"))
    return age_ok & prof_ok & city_ok & sex_ok & kw_ok & cat_ok
