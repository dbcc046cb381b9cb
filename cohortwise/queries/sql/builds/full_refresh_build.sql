select model, 'built' as status, row_count, 0::bigint as repeated_keys
from (
    select 'typed_changes' as model, count(*) as row_count from {typed_changes}
    union all select 'latest_submissions', count(*) from {latest_submissions}
    union all select 'current_submissions', count(*) from {current_submissions}
    union all select 'response_fact', count(*) from {response_fact}
    union all select 'indicator_answer_dim', count(*) from {indicator_answer_dim}
    union all select 'school_trend', count(*) from {school_trend}
    union all select 'indicator_analysis', count(*) from {indicator_analysis}
    union all select 'category_analysis', count(*) from {category_analysis}
    union all select 'change_drivers', count(*) from {change_drivers}
    union all select 'response_distribution', count(*) from {response_distribution}
    union all select 'support_signals', count(*) from {support_signals}
    union all select 'data_freshness', count(*) from {data_freshness}
)
