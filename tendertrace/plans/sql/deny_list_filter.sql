FROM clean_notices WHERE sezione_regionale IS DISTINCT FROM 'NON CLASSIFICATO'
