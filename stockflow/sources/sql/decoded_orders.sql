SELECT response_id, request_key, fetched_at, status, doc IS NOT NULL AS usable,
       doc ->> '$.WebshopOrderId' AS order_id,
       doc ->> '$.ConsumerDetails.DeliveryAddress.FirstName' AS first_name,
       doc ->> '$.ConsumerDetails.DeliveryAddress.LastName' AS last_name,
       doc ->> '$.ConsumerDetails.DeliveryAddress.EmailAddress' AS email,
       doc ->> '$.ConsumerDetails.DeliveryAddress.Street' AS street,
       doc ->> '$.ConsumerDetails.DeliveryAddress.HouseNumber' AS house_number,
       doc ->> '$.ConsumerDetails.DeliveryAddress.HouseNumberAddition' AS house_number_addition,
       doc ->> '$.ConsumerDetails.DeliveryAddress.PostalCode' AS postal_code,
       doc ->> '$.ConsumerDetails.DeliveryAddress.City' AS city,
       doc ->> '$.ConsumerDetails.DeliveryAddress.CountryCode' AS country,
       doc ->> '$.Received' AS ordered,
       doc ->> '$.Shipped' AS shipped
FROM (
    SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN
        CASE WHEN len(json_keys(body)) > 0 THEN body END END AS doc
    FROM order_docs
)
