with entries as (
    select * exclude (answers), unnest(json_keys(answers)) as question_code, unnest(answers ->> '$.*') as given
    from {current_submissions}
)
select
    document_id, entries.question_code, trust_id, school_id, school_classification, year_group, survey_period,
    submitted_at,
    nullif(given, 'null') as answer_value,
    coalesce(given <> 'null', false) as is_answered,
    case
        when is_answered or entries.question_code not in (select question_code from {indicator_answer_dim})
            then coalesce(scale.is_adverse_answer, false)
    end as is_adverse_response
from entries
left join {indicator_answer_dim} as scale
    on scale.question_code = entries.question_code and lower(scale.answer_value) = lower(given)
