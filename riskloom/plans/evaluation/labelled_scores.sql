-- The valid scores of loans whose outcome is known.
SELECT * FROM {{valid_scores}} WHERE defaulted IN (0, 1)
