SELECT entry_id, Id FROM cleaned
