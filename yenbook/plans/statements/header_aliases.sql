-- The headers that can supply each staging field. The lowest priority number is the best.
SELECT names[1] AS field, unnest(names) AS header, generate_subscripts(names, 1) AS priority
FROM (VALUES
    (['trade_date', 'date', 'csvdate', '日付']),
    (['account_name', 'account', '口座・ウォレット名']),
    (['flow_type', 'type', 'タイプ']),
    (['category_name', 'category', 'カテゴリ', 'カテゴリ1']),
    (['category2', 'カテゴリ2']),
    (['amount', '金額']),
    (['currency', 'curr', '通貨', 'Currency']),
    (['rate', 'レート']),
    (['jpy_amount', '円換算金額']),
    (['content', '内容']),
    (['memo', 'メモ']),
    (['segment', '区分'])
) AS listed(names)
