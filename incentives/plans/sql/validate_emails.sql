SELECT entry_id, ClientEmail FROM cleaned
