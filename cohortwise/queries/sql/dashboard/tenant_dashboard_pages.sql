with defaults as (
    select
        trust_id,
        first(option_value order by option_value <> 'mood', sort_position) filter (option_kind = 'category')
            as category,
        arg_max(option_value, sort_position) filter (option_kind = 'period') as last_period
    from {filter_options}
    group by trust_id
),
opening as (
    select
        trust_id, category, last_period,
        first(option_value order by option_value <> 'feels_low', sort_position) as question
    from {filter_options}
    join defaults using (trust_id)
    where option_kind = 'question' and parent_category = category
    group by all
),
entries as (
    select *, 'trend' as panel, row_number() over (partition by trust_id order by survey_period, school_id) as place
    from {indicator_analysis}
    join opening using (trust_id)
    where question_code = question
    union all by name
    select
        *, 'categories' as panel, row_number() over (partition by trust_id order by survey_period, school_id) as place
    from {category_analysis}
    join opening using (trust_id)
    where category_code = category
    union all by name
    select
        *, 'drivers' as panel,
        row_number() over (
            partition by trust_id
            order by abs(category_change_contribution_pp) desc nulls last, school_id, question_code
        ) as place
    from {change_drivers}
    join opening using (trust_id)
    join (select question_code, category_label, interpretation_note from indicator_catalog) using (question_code)
    where category_code = category and survey_period = last_period
    qualify place <= 100
    union all by name
    select
        *, 'distribution' as panel,
        row_number() over (partition by trust_id order by answer_display_order, answer_value) as place
    from {trust_answer_distribution}
    join opening using (trust_id)
    where question_code = question and survey_period = last_period
    union all by name
    select *, 'freshness' as panel, 1 as place from {data_freshness} join opening using (trust_id)
)
select
    trust_id, panel, place::int as sort_position, school_id, school_classification, survey_period, category_code,
    category_label, question_code, indicator_label, interpretation_note, eligible_submission_count,
    answered_response_count, missing_response_count, is_suppressed, adverse_response_count, adverse_response_rate,
    missing_response_rate, previous_adverse_response_rate, period_change_pp, trust_adverse_response_rate,
    trust_gap_pp, coverage_status, movement_status, indicator_count, answered_question_response_count,
    adverse_question_response_rate, missing_question_response_rate, previous_adverse_question_response_rate,
    trust_adverse_question_response_rate, indicator_change_pp, category_change_pp, category_change_contribution_pp,
    driver_rank, answer_value, answer_display_order, response_count, response_rate, last_loaded_at,
    latest_source_updated_at, logical_event_count
from entries
