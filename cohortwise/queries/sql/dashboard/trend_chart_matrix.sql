select
    question_code, survey_period,
    (row_number() over (partition by question_code order by period.sort_position))::int as sort_position,
    period_label,
    max(adverse_response_rate) filter (school_id = 'school_001') as school_001,
    max(adverse_response_rate) filter (school_id = 'school_002') as school_002,
    max(adverse_response_rate) filter (school_id = 'school_003') as school_003,
    max(adverse_response_rate) filter (school_id = 'school_004') as school_004,
    max(trust_adverse_response_rate) as trust_benchmark
from {indicator_analysis}
join {survey_periods} as period using (survey_period)
where trust_id = 'trust_north'
group by question_code, survey_period, period.sort_position, period_label
