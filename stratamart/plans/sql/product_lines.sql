SELECT *
FROM (VALUES ('M', 'Mountain'), ('R', 'Road'), ('S', 'Other Sales'), ('T', 'Touring'))
    t(code, label)
