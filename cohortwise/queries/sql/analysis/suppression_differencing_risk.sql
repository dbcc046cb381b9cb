with pooled as (
    select
        trust_id, survey_period, question_code,
        count(*) filter (is_suppressed) as suppressed_school_count,
        count(*) filter (not is_suppressed) as visible_school_count,
        (sum(eligible_submission_count) filter (is_suppressed))::bigint as hidden_submission_count,
        (sum(answered_response_count) filter (is_suppressed))::bigint as hidden_answered_count,
        max(trust_adverse_response_count) - coalesce(sum(adverse_response_count), 0) as remainder
    from {indicator_analysis}
    group by all
)
select
    * exclude (remainder),
    case
        when suppressed_school_count = 1 or remainder = 0 or remainder = hidden_answered_count then 'exact'
        when hidden_submission_count < 10 then 'small_pool'
        else 'pooled'
    end as risk
from pooled
where suppressed_school_count > 0 and remainder is not null
