SELECT entry_id, Id, Name, Surname, ClientName, ClientSurname, ClientEmail, OrderValue, errors, len(errors) = 0 AS accepted
FROM validated
