-- The values of the segment filter.
SELECT unnest(['total', 'corporate', 'personal', 'corporate_invest', 'personal_invest']) AS segment_filter
