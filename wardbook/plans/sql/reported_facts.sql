SELECT *,
    regexp_full_match(measure_id, 'COMPLICATIONS_AND_DEATHS__MORT_30_(AMI|HF|COPD|STK)|HAIS__HAI_[125]_SIR')
        AS is_headline
FROM @described_facts WHERE value IS NOT NULL
