with drawn as (
    select
        *,
        [
            ('0x' || left(sha256('survey-v1:' || tag || ':' || trimmed[2]), 8))::bigint
            for tag in ['school', 'period', 'time']
        ] as draws
    from {accepted_responses}
)
select
    export_file,
    record_number,
    'submission_' || left(sha256(file_sha256 || ':' || trimmed[2]), 32) as document_id,
    'evt_' || left(sha256(document_id || ':1'), 32) as event_id,
    if(draws[1] % 4 < 2, 'trust_north', 'trust_south') as trust_id,
    'school_00' || (draws[1] % 4 + 1) as school_id,
    ['2018_autumn', '2019_spring', '2019_summer'][draws[2] % 3 + 1] as survey_period,
    ['2018-10-01', '2019-01-07', '2019-04-22'][draws[2] % 3 + 1]::timestamp + to_minutes(draws[3] % 100800)
        as submitted_at,
    submitted_at + interval 1 hour as source_updated_at
from drawn
