"""Per-tenant dashboard filter options and request filter validation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.periods import period_sort_key
from cohortwise.functions.rules import first_matching_rule
from cohortwise.functions.text import matches
from cohortwise.operators.ordered import with_row_number
from cohortwise.operators.sizing import as_lookup
from cohortwise.storage.scratch import staged

SCHOOL = "school"
PERIOD = "period"
CATEGORY = "category"
QUESTION = "question"
DEFAULT_CATEGORY = "mood"
DEFAULT_QUESTION = "feels_low"

# Supported request filters and the regex each must match when provided.
FILTER_PATTERNS = {
    "school_id": "school_[0-9]{3,}",
    "category_code": "[a-z0-9_]{1,80}",
    "question_code": "[a-z0-9_]{1,80}",
    "period_from": "[0-9]{4}_[a-z]+",
    "period_to": "[0-9]{4}_[a-z]+",
}


def get_available_options(indicators: DataFrame) -> DataFrame:
    """Return each trust's schools, periods, categories and questions, including those with suppressed metrics.

    A school's label is the classification from its last row. A question's parent is its category.
    """

    def build_option(
        kind: str,
        value_col: str,
        label_col: str | None = None,
        parent_col: str | None = None,
    ) -> Column:
        null_string = F.lit(None).cast("string")
        return F.struct(
            F.lit(kind).alias("option_kind"),
            F.col(value_col).alias("option_value"),
            (F.col(label_col) if label_col else null_string).alias("option_label"),
            (F.col(parent_col) if parent_col else null_string).alias("parent_category"),
        )

    sort_key = F.struct("survey_period", "category_code", "question_code")
    options = F.concat(
        F.array(
            F.max_by(
                build_option(SCHOOL, "school_id", "school_classification"), sort_key
            )
        ),
        F.collect_set(build_option(PERIOD, "survey_period")),
        F.collect_set(build_option(CATEGORY, "category_code", "category_label")),
        F.collect_set(
            build_option(QUESTION, "question_code", "indicator_label", "category_code")
        ),
    )
    # Aggregating per school bounds each array by the number of periods and catalogue questions, regardless of trust size.
    school_options = indicators.groupBy("trust_id", "school_id").agg(
        options.alias("options")
    )
    return school_options.select("trust_id", F.inline("options")).distinct()


def build_filter_options(indicators: DataFrame) -> DataFrame:
    """Return the available options, numbered in display order per trust and option kind."""
    kind = F.col("option_kind")
    display_order = [
        F.when(kind == PERIOD, period_sort_key("option_value")),
        F.when(kind != SCHOOL, F.col("option_label")),
        "option_value",
    ]
    return with_row_number(
        get_available_options(indicators), ["trust_id", "option_kind"], display_order
    )


def resolve_requests(requests: DataFrame, indicators: DataFrame) -> DataFrame:
    """Validate each request and return its ``outcome`` and, if ``ok``, its filters with defaults applied.

    The category defaults to the requested question's category, the question to one in that category, and the periods
    to the trust's full range. A request is rejected if its category, period or school is not available to the trust.
    The outcome is the same whether or not the value exists for another trust.

    Filter values are only compared with the tenant's own options and are never interpolated into SQL.
    """
    return _resolved(requests, staged(get_available_options(indicators)), as_lookup)


def resolve_request(
    indicators: DataFrame, trust_id: str, **filters: str | None
) -> DataFrame:
    """Resolve a single request like :func:`resolve_requests`, reading only that trust's rows and writing nothing."""
    if unknown_filters := set(filters).difference(FILTER_PATTERNS):
        raise TypeError(f"Unknown filters: {', '.join(sorted(unknown_filters))}")
    params = {"trust_id": trust_id, **dict.fromkeys(FILTER_PATTERNS), **filters}
    request = indicators.sparkSession.range(1).select(
        F.col("id").alias("request_id"),
        *(F.lit(value).cast("string").alias(name) for name, value in params.items()),
    )
    options = get_available_options(
        indicators.filter(F.col("trust_id") == F.lit(trust_id))
    )
    return _resolved(request, options, lambda df: df)


def _resolved(
    requests: DataFrame,
    options: DataFrame,
    prepare_lookup: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    df = requests.join(
        prepare_lookup(_aggregate_trust_options(options)), "trust_id", "left"
    )
    df = df.withColumn(
        "is_malformed",
        F.greatest(
            *(
                F.isnotnull(name) & ~matches(name, pattern)
                for name, pattern in FILTER_PATTERNS.items()
            )
        ),
    )

    def find_question(questions_col: str, code: Column) -> Column:
        return F.get(F.filter(questions_col, lambda question: question.code == code), 0)

    requested_question = F.col("question_code")
    category = F.coalesce(
        "category_code",
        find_question("questions", requested_question).category,
        "default_category",
    )
    question = F.coalesce(
        find_question("choices", requested_question),
        find_question("choices", F.lit(DEFAULT_QUESTION)),
        F.get("choices", 0),
    )
    df = (
        df.withColumn("category_code", category)
        .withColumn(
            "choices",
            F.filter(
                "questions", lambda option: option.category == F.col("category_code")
            ),
        )
        .withColumn("question_code", question.code)
        .withColumn("period_from", F.coalesce("period_from", "first_period"))
        .withColumn("period_to", F.coalesce("period_to", "last_period"))
    )
    for name, kind in {
        "period_from": PERIOD,
        "period_to": PERIOD,
        "school_id": SCHOOL,
    }.items():
        kind_options = options.filter(F.col("option_kind") == kind)
        lookup = kind_options.select(
            "trust_id",
            F.col("option_value").alias(name),
            F.lit(True).alias(f"knows_{name}"),
        )
        df = df.join(prepare_lookup(lookup), ["trust_id", name], "left")

    rejection_rules = {
        "malformed": F.col("is_malformed"),
        "no_data": F.isnull("questions"),
        "unknown_category": F.isnull("question_code"),
        "unknown_period": F.isnull("knows_period_from") | F.isnull("knows_period_to"),
        "reversed_periods": period_sort_key("period_from")
        > period_sort_key("period_to"),
        "unknown_school": F.isnotnull("school_id") & F.isnull("knows_school_id"),
    }
    filter_cols = [
        F.when(F.col("outcome") == "ok", F.col(name)).alias(name)
        for name in FILTER_PATTERNS
    ]
    validated = df.withColumn(
        "outcome", first_matching_rule(rejection_rules, otherwise="ok")
    )
    return validated.select("request_id", "trust_id", "outcome", *filter_cols)


def _aggregate_trust_options(options: DataFrame) -> DataFrame:
    """Return one row per trust with its defaults and an array of questions, bounded by the catalogue size."""
    kind = F.col("option_kind")
    value = F.col("option_value")
    question = F.struct(
        "option_label", value.alias("code"), F.col("parent_category").alias("category")
    )
    category = F.struct(
        (value != DEFAULT_CATEGORY).alias("is_other"),
        "option_label",
        value.alias("code"),
    )
    period = F.when(kind == PERIOD, period_sort_key(value))
    return options.groupBy("trust_id").agg(
        F.sort_array(F.collect_list(F.when(kind == QUESTION, question))).alias(
            "questions"
        ),
        F.min(F.when(kind == CATEGORY, category)).code.alias("default_category"),
        F.min(period).period.alias("first_period"),
        F.max(period).period.alias("last_period"),
    )
