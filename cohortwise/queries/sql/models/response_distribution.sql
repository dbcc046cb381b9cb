with spellings as (
    select
        trust_id, school_id, survey_period, question_code, answer_value,
        list(distinct school_classification) filter (school_classification is not null) as classifications,
        count(*) as responses
    from {reportable_fact}
    group by all
)
select
    trust_id, school_id, survey_period, spellings.question_code, spellings.answer_value,
    if(len(classifications) = 1, classifications[1], 'Mixed source classifications') as school_classification,
    category_code, answer_display_order, eligible_submission_count, is_suppressed,
    if(is_suppressed, null, responses) as response_count,
    answered_response_count,
    (20000 * response_count + answered_response_count) // (2 * answered_response_count) / 10000 as response_rate
from spellings
join {protected_cohorts} using (trust_id, school_id, survey_period, question_code)
join {indicator_answer_dim} as scale
    on scale.question_code = spellings.question_code and lower(scale.answer_value) = lower(spellings.answer_value)
