select
    question_code,
    count(document_id) as submission_count,
    count(answer_value) as answered_response_count,
    count(distinct school_id) as school_count,
    arg_min(survey_period, sort_position) as first_period,
    arg_max(survey_period, sort_position) as last_period,
    coalesce(
        indicator_label, array_to_string([upper(word[1]) || word[2:] for word in string_split(question_code, '_')], ' ')
    ) as question_label,
    indicator_label is not null as is_curated
from (
    select *
    from {response_fact}
    left join (select survey_period, sort_position from {survey_periods}) using (survey_period)
    full join indicator_catalog using (question_code)
)
group by question_code, indicator_label
