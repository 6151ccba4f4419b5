SELECT entry_id, Name, Surname, ClientName, ClientSurname FROM cleaned
