with published as (
    select 'school_trend' as dataset, trust_id, school_id from {school_trend}
    union all select 'indicator_analysis', trust_id, school_id from {indicator_analysis}
    union all select 'category_analysis', trust_id, school_id from {category_analysis}
    union all select 'change_drivers', trust_id, school_id from {change_drivers}
    union all select 'response_distribution', trust_id, school_id from {response_distribution}
    union all select 'support_signals', trust_id, school_id from {support_signals}
    union all select 'data_freshness', trust_id, null from {data_freshness}
),
expected as (
    select trust_id, unnest([
        'school_trend', 'indicator_analysis', 'category_analysis', 'change_drivers', 'response_distribution',
        'support_signals', 'data_freshness'
    ]) as dataset
    from {data_freshness}
)
select
    trust_id, dataset,
    count(published.dataset) as visible_rows,
    count(distinct school_id) as school_count,
    0::bigint as leaked_rows
from expected
left join published using (trust_id, dataset)
group by trust_id, dataset
