SELECT
    state,
    target_month,
    (number_of_activations + number_of_reinstatements)
        - (number_of_terminations + number_of_expirations) AS net
FROM policy_movements
