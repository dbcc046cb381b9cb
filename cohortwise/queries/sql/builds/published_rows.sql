-- Every row of the seven published marts, by its key.
select trust_id, 'school_trend' as dataset, mart::varchar as content,
    [school_id, school_classification, survey_period, question_code] as key
from {school_trend} as mart
union all
select trust_id, 'indicator_analysis' as dataset, mart::varchar as content,
    [school_id, survey_period, question_code] as key
from {indicator_analysis} as mart
union all
select trust_id, 'category_analysis' as dataset, mart::varchar as content,
    [school_id, survey_period, category_code] as key
from {category_analysis} as mart
union all
select trust_id, 'change_drivers' as dataset, mart::varchar as content,
    [school_id, survey_period, question_code] as key
from {change_drivers} as mart
union all
select trust_id, 'response_distribution' as dataset, mart::varchar as content,
    [school_id, survey_period, question_code, answer_value] as key
from {response_distribution} as mart
union all
select trust_id, 'support_signals' as dataset, mart::varchar as content,
    [school_id, school_classification, survey_period, question_code] as key
from {support_signals} as mart
union all
select trust_id, 'data_freshness' as dataset, mart::varchar as content,
    [trust_id] as key
from {data_freshness} as mart
