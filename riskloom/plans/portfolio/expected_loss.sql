SELECT model_name, risk_tier, count(at_risk) AS valued_count, count(*) - count(at_risk) AS skipped_count,
       coalesce(sum(at_risk), 0) AS total_exposure,
       coalesce(sum(estimated_pd * at_risk * loss_given_default), 0) AS total_expected_loss,
       100 * total_expected_loss / nullif(total_exposure, 0) AS loss_rate_pct
FROM (
    SELECT *, CASE WHEN isfinite(exposure) AND exposure >= 0 AND loss_given_default BETWEEN 0 AND 1 THEN exposure END
                  AS at_risk
    FROM {{valid_scores}}
)
GROUP BY model_name, risk_tier
