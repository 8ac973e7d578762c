SELECT DISTINCT * EXCLUDE (oggetto_lotto, cod_cpv, descrizione_cpv, flag_prevalente) FROM raw_notices
