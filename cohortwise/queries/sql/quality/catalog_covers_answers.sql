with given as (
    select question_code, lower(answer_value) as answer_value, count(*) as response_count
    from {response_fact}
    where is_answered
    group by all
)
select
    given.*,
    list_contains(
        case
            when starts_with(given.question_code, 'feels_') then ['very often', 'all the time']
            when starts_with(given.question_code, 'has_') then ['not once', 'hardly ever']
            when starts_with(given.question_code, 'class_') then ['not true', 'barely true']
            when starts_with(given.question_code, 'place_') then ['frightened', 'uneasy']
            when given.question_code = 'friend_circle' then ['fed up', 'not pleased']
            when given.question_code = 'friend_teasing' then ['weekly', 'twice a week', 'daily']
            when given.question_code = 'meal_choice' then ['awful', 'weak']
            else []
        end,
        given.answer_value
    ) as coded_adverse,
    scale.is_adverse_answer as catalog_adverse,
    case catalog_adverse = coded_adverse when true then 'ok' when false then 'disagrees' else 'uncatalogued' end
        as finding
from given
left join {indicator_answer_dim} as scale
    on scale.question_code = given.question_code and lower(scale.answer_value) = given.answer_value
