SELECT * EXCLUDE (endpoint) FROM @validated_requests
