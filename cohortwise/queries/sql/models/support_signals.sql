with counted as (
    select
        trust_id, school_id, school_classification, survey_period, question_code, category_code,
        count(*) as answered,
        count(*) filter (is_adverse_response) as adverse
    from {reportable_fact}
    where is_answered
    group by all
),
protected as (
    select counted.*, cohort.is_suppressed, if(cohort.is_suppressed, null, adverse) as shown
    from counted
    join {protected_cohorts} as cohort using (trust_id, school_id, survey_period, question_code)
)
select
    trust_id, school_id, school_classification, survey_period, question_code,
    category_code as support_signal_category,
    answered as answered_response_count,
    is_suppressed,
    shown as adverse_response_count,
    (20000 * shown + answered) // (2 * answered) / 10000 as adverse_response_rate,
    ['lower', 'watch', 'elevated'][1 + (10 * shown >= answered)::int + (5 * shown >= answered)::int]
        as product_signal_level
from protected
