with shares as (
    select
        question.*,
        category.period_change_pp as category_change_pp,
        adverse_response_count::hugeint * previous_answered_question_response_count
            - previous_adverse_response_count::hugeint * answered_question_response_count as numerator,
        nullif(answered_question_response_count::hugeint * previous_answered_question_response_count, 0) as divisor,
        sign(numerator) * ((20000 * abs(numerator) + divisor) // (2 * divisor)) as points
    from {indicator_analysis} as question
    join {category_analysis} as category using (trust_id, school_id, survey_period, category_code)
)
select
    trust_id, school_id, survey_period, question_code, category_code, school_classification, indicator_label,
    eligible_submission_count, is_suppressed, adverse_response_rate, previous_adverse_response_rate,
    period_change_pp as indicator_change_pp,
    category_change_pp,
    points / 100 as category_change_contribution_pp,
    (row_number() over (
        partition by trust_id, school_id, survey_period, category_code
        order by abs(points) desc nulls last, question_code
    ))::int as driver_rank
from shares
