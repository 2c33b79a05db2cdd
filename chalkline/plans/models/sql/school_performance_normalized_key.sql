SELECT school_id, COLUMNS('rating|progress|score') FROM {{normalized_schools}}
