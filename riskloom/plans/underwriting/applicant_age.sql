SELECT application_id,
       CASE WHEN coalesce(date_of_birth, '') = '' THEN stated_age
            ELSE year(today) - year(born) - (strftime(today, '%m%d') < strftime(born, '%m%d'))::INT END::INT AS age,
       CASE WHEN born IS NOT NULL THEN 'birth_date'
            WHEN date_of_birth <> '' THEN 'invalid'
            WHEN stated_age IS NOT NULL THEN 'stated'
            ELSE 'missing' END AS age_source
FROM (
    SELECT *, make_timestamp(epoch_us(submitted_at))::DATE AS today,
           CASE WHEN regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                     AND date_of_birth NOT LIKE '0000%' THEN try_cast(date_of_birth AS DATE) END AS born
    FROM {{current_forms}}
)
