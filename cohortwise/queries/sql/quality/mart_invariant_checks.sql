with keys as (
    select 'response_fact' as model, count(*) as occurrences from {response_fact} group by document_id, question_code
    union all select 'indicator_answer_dim', count(*) from {indicator_answer_dim}
        group by question_code, lower(answer_value)
    union all select 'indicator_analysis', count(*) from {indicator_analysis}
        group by trust_id, school_id, survey_period, question_code
    union all select 'category_analysis', count(*) from {category_analysis}
        group by trust_id, school_id, survey_period, category_code
    union all select unnest(['response_fact', 'indicator_answer_dim', 'indicator_analysis', 'category_analysis']), 0
)
select
    'grain' as check_name, model, sum(occurrences)::bigint as checked_rows,
    count(*) filter (occurrences > 1) as violations
from keys
group by model
union all
select 'counts', 'school_trend', count(*), count(*) filter (
    eligible_submission_count - missing_response_count <> answered_response_count
    or answered_response_count < adverse_response_count
)
from {school_trend}
union all
select 'suppression', 'indicator_analysis', count(*), count(coalesce(
    adverse_response_count, adverse_response_rate, missing_response_rate, period_change_pp, trust_gap_pp
))
from {indicator_analysis}
where is_suppressed
union all
select 'suppression', 'category_analysis', count(*), count(coalesce(
    adverse_question_response_count, adverse_question_response_rate, missing_question_response_rate,
    period_change_pp, trust_gap_pp
))
from {category_analysis}
where is_suppressed
