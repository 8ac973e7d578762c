FROM source_events
