with files as (
    select
        request_id,
        count(csv_record) as row_count,
        (select header from {export_header}) || e'\r\n'
            || coalesce(string_agg(csv_record, e'\r\n' order by records.survey_period, records.school_id), '')
            || e'\r\n' as content
    from {request_selection} as wanted
    join {survey_periods} as opening on opening.survey_period = period_from
    join {survey_periods} as closing on closing.survey_period = period_to
    left join (select * from {export_records} join {survey_periods} using (survey_period)) as records
        on records.trust_id = wanted.trust_id and records.question_code = wanted.question_code
        and records.school_id = coalesce(wanted.school_id, records.school_id)
        and records.sort_position between opening.sort_position and closing.sort_position
    group by request_id
)
select
    request_id, trust_id, outcome,
    'survey-' || question_code || '.csv' as download_name,
    row_count,
    strlen(content) as byte_count,
    sha256(content) as file_sha256
from {request_selection}
left join files using (request_id)
