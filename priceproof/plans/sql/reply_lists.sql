-- Every reply with its JSON object, if it is one, and the entries of the object's first value, if that is an array.
WITH parsed AS (
    SELECT *, if(json_type(TRY_CAST(body AS JSON)) = 'OBJECT', TRY_CAST(body AS JSON), NULL) AS object
    FROM model_replies
), opened AS (
    SELECT *, json_extract(object, '$.*')[1] AS wrapped FROM parsed
)
SELECT *, if(json_type(wrapped) = 'ARRAY', json_extract(wrapped, '$[*]'), NULL) AS entries FROM opened
