-- Contracts of the training and validation splits with their current
-- probability under both model versions and their latest repeat-business flag.
-- Among flags of the same moment, true wins over false and false over null.
WITH scores AS (
  SELECT contract_reference,
         max(struct(scored_at, score_id, predict_prob)) FILTER (WHERE model_version = 'V5') AS v5,
         max(struct(scored_at, score_id, predict_prob)) FILTER (WHERE model_version = 'V6') AS v6
  FROM model_scores
  GROUP BY contract_reference),
flags AS (
  SELECT contract_reference, max(struct(updated_at, is_repeat_business)) AS latest
  FROM contract_flags
  GROUP BY contract_reference)
SELECT a.*, s.v5.predict_prob AS prob_v5, s.v6.predict_prob AS prob_v6, f.latest.is_repeat_business AS is_repeat_business
FROM loan_applications a
LEFT JOIN scores s ON s.contract_reference = a.contract_reference
LEFT JOIN flags f ON f.contract_reference = a.contract_reference
WHERE a.dataframe IN ('train', 'validation')
