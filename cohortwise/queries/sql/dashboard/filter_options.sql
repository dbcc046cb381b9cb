with options as (
    select
        trust_id, 'school' as option_kind, school_id as option_value,
        last(school_classification order by survey_period, category_code, question_code) as option_label,
        null as parent_category, '' as sort_text
    from {indicator_analysis}
    group by trust_id, school_id
    union
    select trust_id, 'period', survey_period, null, null, printf('%012d', sort_position)
    from {indicator_analysis}
    join {survey_periods} using (survey_period)
    union
    select trust_id, 'category', category_code, category_label, null, category_label from {indicator_analysis}
    union
    select trust_id, 'question', question_code, indicator_label, category_code, indicator_label
    from {indicator_analysis}
)
select
    * exclude (sort_text),
    (row_number() over (partition by trust_id, option_kind order by sort_text, option_value))::int as sort_position
from options
