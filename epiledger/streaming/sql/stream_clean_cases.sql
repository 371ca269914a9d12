{{clean_cases}}
