SELECT entry_id, OrderValue FROM cleaned
