-- Every batch line with its content as strict JSON, null if it is not.
with parsed as (
    select *, case when json_valid(line_text) and regexp_matches(line_text, '^\s*[{]') then line_text end as body
    from batch_lines
)
select
    * exclude (body),
    case when body not in (
        select body from (select distinct body from parsed), json_tree(body) as node
        group by body, node.parent, node.key
        having count(*) > 1
    ) then body::json end as sent
from parsed
