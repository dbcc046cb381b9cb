-- Every row of the indicator analysis as a CSV record.
with cells as (
    select
        trust_id, school_id, survey_period, question_code,
        [
            school_id, school_classification, survey_period, category_code, question_code, indicator_label,
            eligible_submission_count::varchar, answered_response_count::varchar, missing_response_count::varchar,
            is_suppressed::varchar, adverse_response_count::varchar
        ] || [
            rtrim(rtrim(printf('%.4f', figure), '0'), '.')
            for figure in [
                adverse_response_rate, previous_adverse_response_rate, period_change_pp,
                trust_adverse_response_rate, trust_gap_pp
            ]
        ] || [coverage_status, movement_status, interpretation_note] as plain,
        [regexp_replace(coalesce(cell, ''), '^([=+@-])', '''\1') for cell in plain] as guarded
    from {indicator_analysis}
)
select
    trust_id, school_id, survey_period, question_code,
    array_to_string(
        [if(regexp_matches(cell, '[,"\r\n]'), '"' || replace(cell, '"', '""') || '"', cell) for cell in guarded], ','
    ) as csv_record
from cells
