sha256(array_to_string(
    list_transform([@profile_fields], lambda field: coalesce(@strip(field), '')), '|'))
