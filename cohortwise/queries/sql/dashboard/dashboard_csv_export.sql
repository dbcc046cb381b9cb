with records as (
    select * from {export_records} where question_code = 'feels_low'
)
select
    trust_id,
    1 + row_number() over (partition by trust_id order by survey_period, school_id) as record_number,
    csv_record
from records
union
select trust_id, 1, (select header from {export_header}) from records
