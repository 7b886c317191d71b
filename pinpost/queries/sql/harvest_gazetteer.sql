WITH {{harvested}}
FROM harvested
