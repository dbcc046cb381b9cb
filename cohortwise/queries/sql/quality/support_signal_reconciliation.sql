with direct as (
    select
        trust_id, school_id, school_classification, survey_period, question_code, answered_response_count,
        if(
            sum(eligible_submission_count) over (partition by trust_id, school_id, survey_period, question_code) < 10,
            null,
            adverse_response_count
        ) as adverse_response_count
    from {school_trend}
    qualify answered_response_count > 0
),
published as (
    select trust_id, school_id, school_classification, survey_period, question_code, columns('_response_count$')
    from {support_signals}
)
select 'fact' as side, * from (from direct except from published)
union all
select 'mart', * from (from published except from direct)
